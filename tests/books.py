"""Builders for small insurance test datasets. All names, emails and phone numbers are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from claimlens import schema

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    **{
        f"decimal({precision},2)": pa.decimal128(precision, 2)
        for precision in (5, 10, 12)
    },
    "decimal(16,3)": pa.decimal128(16, 3),
}


def _parse_value(value, sql_type):
    if value is None:
        return None
    if sql_type.startswith("decimal"):
        return Decimal(str(value))
    parse = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}.get(
        sql_type
    )
    return parse(value) if parse and isinstance(value, str) else value


def write_rows(path, table, rows, rows_per_group=None):
    """Write dicts to one Parquet file. Dates, timestamps and decimals may be strings; omitted columns are null."""
    columns = {
        field.name: pa.array(
            [_parse_value(row.get(field.name), field.type) for row in rows],
            _ARROW_TYPES[field.type],
        )
        for field in table.fields
    }
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path, rows_per_group)


def write_dataset(output_dir, **rows):
    for table in schema.STORED_TABLES + schema.FEEDS:
        write_rows(
            Path(output_dir) / f"{table.name}.parquet", table, rows.pop(table.name, [])
        )
    assert not rows, f"no such tables: {list(rows)}"
    return str(output_dir)


def customer(customer_id, **values):
    return {
        "customer_id": customer_id,
        "full_name": f"Customer {customer_id}",
        "dob": "1980-01-01",
        **values,
    }


def adjuster(adjuster_id, **values):
    return {
        "adjuster_id": adjuster_id,
        "full_name": f"Adjuster {adjuster_id}",
        **values,
    }


def policy(policy_id, customer_id=1, **values):
    return {
        "policy_id": policy_id,
        "customer_id": customer_id,
        "policy_type": "Auto",
        "start_date": "2024-01-01",
        "end_date": "2024-12-31",
        "premium_amount": 100,
        "coverage_amount": 10_000,
        "status": "Active",
        **values,
    }


def claim(claim_id, policy_id=1, claim_date="2024-06-01", **values):
    return {
        "claim_id": claim_id,
        "policy_id": policy_id,
        "incident_date": claim_date,
        "claim_date": claim_date,
        "claim_amount": 100,
        "approved_amount": 0,
        "claim_type": "Theft",
        "status": "Pending",
        **values,
    }


def flag(flag_id, claim_id, risk_score=50, **values):
    return {
        "flag_id": flag_id,
        "claim_id": claim_id,
        "risk_score": risk_score,
        **values,
    }


def change(change_id, claim_id, changed_at, status, **values):
    return {
        "change_id": change_id,
        "claim_id": claim_id,
        "changed_at": changed_at,
        "status": status,
        **values,
    }


def submission(
    submission_id,
    claim_id,
    policy_id=1,
    sent_at="2025-07-01 12:00",
    adjuster_id=None,
    **members,
):
    defaults = {
        "incident_date": "2025-06-30",
        "claim_date": "2025-07-01",
        "claim_amount": "100",
        "claim_type": "Fire",
    }
    return {
        "submission_id": submission_id,
        "sent_at": sent_at,
        "claim_id": claim_id,
        "policy_id": policy_id,
        "adjuster_id": adjuster_id,
        "payload": json.dumps({**defaults, **members}),
    }


def signup(signup_id, **values):
    return {
        "signup_id": signup_id,
        "sent_at": "2025-07-01 12:00",
        "full_name": "New Holder",
        "dob": "1990-02-03",
        **values,
    }


def application(application_id, csv_line, customer_id=1):
    return {
        "application_id": application_id,
        "sent_at": "2025-07-01 12:00",
        "customer_id": customer_id,
        "csv_line": csv_line,
    }


class _RandomDataGenerator(random.Random):
    def pick(self, *values):
        return self.choice(values)

    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.12 else default

    def skewed_id(self, count):
        """Return hot key 1 a third of the time, otherwise a random id that occasionally exceeds `count`."""
        return 1 if self.random() < 1 / 3 else self.randint(1, count + count // 10 + 1)

    def day(self):
        return date(2023, 10, 1) + timedelta(
            days=self.randrange(0, 660, self.pick(1, 7, 30))
        )

    def moment(self, start):
        return datetime.fromisoformat(start) + timedelta(
            days=self.randrange(0, 90, 3), hours=self.pick(0, 0, 0, 13)
        )

    def amount(self):
        return self.mostly(
            self.pick(100, 300, 2000, "2000.01", 7000, "7000.01", 9000),
            0,
            -250,
            "0.01",
            "33.33",
        )

    def status(self):
        return self.mostly(self.choice(schema.CLAIM_STATUSES), None, "", "approved")

    def email(self):
        return self.mostly(
            f"{self.pick('rene', 'René', ' RENÉ')}{self.randrange(50)}@mail.example",
            None,
            "",
            "  ",
        )

    def redelivered(self, messages):
        """Simulate redelivery: duplicate 10% of the messages and repeat the first to make up about a third of the rows."""
        return (
            messages
            + self.sample(messages, len(messages) // 10)
            + messages[:1] * (len(messages) // 2)
        )


def generate_edge_case_dataset(seed):
    """Generate low-cardinality rows for all sixteen tables, with frequent ties, nulls, orphan records and hot keys."""
    rng = _RandomDataGenerator(seed)
    return {
        **_generate_edge_case_tables(rng),
        **_generate_edge_case_feeds(rng),
        **_generate_edge_case_typed_feeds(rng),
    }


def _generate_edge_case_tables(rng):
    customers = [
        customer(
            customer_id,
            full_name=rng.mostly(
                rng.pick("Ada Öz", " ada öz", "Bo Li", "Cy Ng"), "x" * 101, "x" * 100
            ),
            dob=date(1980, 1, rng.randint(1, 28)),
            gender=rng.mostly(rng.choice(schema.GENDERS), None, ""),
            city=rng.mostly(
                rng.pick("Aby", " aby ", "Bow", "Cyr", "Dux", "Éck"), None, ""
            ),
            state=rng.mostly(rng.pick("North", "NORTH ", "South"), None, " "),
            email=rng.email(),
            phone=rng.mostly(
                rng.pick("+999-555-{:04}", "999 555{:04}").format(rng.skewed_id(60)),
                None,
                "123456",
            ),
            created_at=rng.mostly(rng.moment("2023-01-01"), None),
        )
        for customer_id in range(1, 81)
    ]
    policies = []
    for policy_id in range(1, 151):
        start_date = date(2023, 10, 1) + timedelta(days=30 * rng.randrange(12))
        policies.append(
            policy(
                policy_id,
                rng.skewed_id(80),
                policy_type=rng.mostly(
                    rng.pick("Auto", "Auto", "Home", "Health"), "Life", "auto"
                ),
                start_date=start_date,
                end_date=start_date
                + timedelta(days=rng.mostly(rng.pick(29, 29, 59, 719), -1, -31, 0)),
                premium_amount=rng.mostly(rng.pick(120, "365.55", 800), 0),
                coverage_amount=rng.mostly(rng.pick(10_000, 3000), 0, -100),
                status=rng.mostly(
                    rng.pick("Active", *schema.POLICY_STATUSES), None, ""
                ),
            )
        )
    policies[0].update(
        customer_id=1, status="Active", policy_type="Auto", coverage_amount=10_000
    )
    claims = {}
    while len(claims) < 600:
        claim_id = 1 if len(claims) < 2 else rng.randint(1, 700)
        claim_date = rng.day()
        claims[claim_id, claim_date] = claim(
            claim_id,
            rng.skewed_id(120),
            claim_date,
            adjuster_id=rng.mostly(rng.skewed_id(6), None, 99),
            incident_date=rng.pick(
                date(2024, 2, 29), claim_date - timedelta(days=rng.randint(-2, 20))
            ),
            claim_amount=rng.amount(),
            approved_amount=rng.mostly(rng.amount(), None),
            claim_type=rng.mostly(
                rng.pick("Theft", "Theft", "Fire", "Natural Disaster"), "Other", "Flood"
            ),
            description=rng.mostly("Gutter torn off.", None, "", "é" * 32_768),
            status=rng.status(),
            resolution_date=rng.pick(
                None, claim_date + timedelta(days=rng.randint(-3, 40))
            ),
        )
    flags = [
        flag(
            flag_id,
            rng.skewed_id(660),
            rng.mostly(rng.pick("39.99", 40, 65, 70, 80, "84.99", 85), None, -5, 120),
            flag_reason=rng.mostly(
                rng.pick("Tip", "tip ; Late receipt;tip", "Él; ;"), None, ""
            ),
            reviewed_by=rng.mostly(rng.skewed_id(6), None, 99),
            review_outcome=rng.mostly(
                rng.pick("False Positive", *schema.REVIEW_OUTCOMES), None, ""
            ),
        )
        for flag_id in range(1, 241)
    ]
    next(iter(claims.values())).update(policy_id=1, status="Fraud Suspected")

    def generate_audit_json():
        valid_json = json.dumps(
            {
                "status": rng.status(),
                "approved_amount": rng.mostly(12.5, None, "7", 1e15, 3),
            }
        )
        return rng.mostly(
            valid_json, None, "{", '{"status": 5}', '["status"]', '{"note": "by hand"}'
        )

    audit_log = [
        {
            "log_id": log_id,
            "table_name": rng.mostly("claims", None, "policies"),
            "record_id": rng.mostly(rng.skewed_id(120), None),
            "action": rng.mostly("UPDATE", None, "INSERT", "update"),
            "old_value": generate_audit_json(),
            "new_value": generate_audit_json(),
            "changed_at": rng.mostly(
                rng.moment(rng.pick("2024-08-01", "2024-12-02")), None
            ),
        }
        for log_id in range(1, 701)
    ]
    return {
        "customers": customers,
        "policies": policies,
        "adjusters": [
            adjuster(adjuster_id, specialization=rng.pick("Auto", None, "Boats"))
            for adjuster_id in range(1, 10)
        ],
        "claims": list(claims.values()),
        "fraud_flags": flags,
        "audit_log": audit_log,
    }


def _generate_edge_case_feeds(rng):
    # The malformed dates, amounts and payloads below are synthetic test data.
    def generate_date():
        return rng.mostly(
            rng.pick("2023-10-01", " 2025-07-02 "),
            "2025-02-30",
            "2025-7-1",
            "0999-01-01",
            "",
            "2025-07-01\n",
        )

    def generate_amount():
        return rng.mostly(
            rng.pick("100", "7000.005", "-0.125"),
            "1e3",
            "9999999999.995",
            "99999999.995",
            ".5",
            " ",
        )

    def generate_payload():
        fields = {
            "incident_date": generate_date(),
            "claim_date": generate_date(),
            "claim_amount": rng.mostly(generate_amount(), 12345678.5, 40, True, None),
            "claim_type": rng.mostly("Theft", " natural DISASTER", "Flood", None),
            **rng.pick(
                {},
                {"status": rng.status()},
                {"approved_amount": rng.pick(None, "5")},
                {"Status": "?"},
            ),
        }
        text = json.dumps(fields)
        return rng.mostly(
            text,
            None,
            "",
            "[]",
            "null",
            text[:-1],
            text + " x",
            f"[{text}]",
            text.replace('"', "'"),
        )

    def generate_csv_line():
        fields = [
            rng.mostly("Auto", " life", "Boat"),
            generate_date(),
            generate_date(),
            generate_amount(),
            generate_amount(),
        ]
        text = ",".join(fields + rng.pick([], [], [""], ["EXPIRED"], ["Open"]))
        return rng.mostly(text, None, "", text + ",,", text.replace(",", ";"))

    feeds = {
        "claim_submissions": [
            submission(
                submission_id,
                rng.mostly(rng.skewed_id(720), None),
                rng.mostly(rng.skewed_id(150), None),
                rng.moment("2025-07-01"),
                rng.pick(None, rng.skewed_id(9)),
            )
            | {"payload": generate_payload()}
            for submission_id in range(1, 401)
        ],
        "claim_changes": [
            change(
                change_id,
                rng.skewed_id(200),
                rng.moment("2025-07-01"),
                rng.status(),
                approved_amount=rng.mostly(rng.amount(), None),
                resolution_date=rng.pick(None, rng.day()),
            )
            for change_id in range(1, 501)
        ],
        "customer_signups": [
            signup(
                signup_id,
                full_name=rng.mostly(" Di Wu ", None, " ", "ü" * 100, "ü" * 101),
                dob=generate_date(),
                gender=rng.mostly("f", None, "", "X"),
                email=rng.email(),
                phone=rng.mostly(None, "9" * 21),
            )
            for signup_id in range(1, 121)
        ],
        "policy_applications": [
            application(
                application_id, generate_csv_line(), rng.mostly(rng.skewed_id(80), None)
            )
            for application_id in range(1, 201)
        ],
        "flag_reviews": [
            {
                "review_id": review_id,
                "reviewed_at": rng.moment("2025-07-01"),
                "flag_id": rng.skewed_id(240),
                "reviewed_by": rng.mostly(rng.skewed_id(6), None),
                "review_outcome": rng.mostly(rng.choice(schema.REVIEW_OUTCOMES), None),
            }
            for review_id in range(1, 201)
        ],
        "delete_requests": [
            {
                "request_id": request_id,
                "sent_at": rng.moment("2025-07-01"),
                "customer_id": rng.pick(None, rng.skewed_id(80)),
                "policy_id": rng.pick(None, rng.skewed_id(150)),
                "adjuster_id": rng.pick(None, None, rng.skewed_id(9), 99),
            }
            for request_id in range(1, 81)
        ],
    }
    return {name: rng.redelivered(messages) for name, messages in feeds.items()}


def _generate_edge_case_typed_feeds(rng):
    row_factories = {
        "new_customers": lambda: {
            "full_name": rng.mostly("New Holder", None, "", "n" * 101),
            "dob": rng.mostly("1990-02-03", None),
            "gender": rng.mostly(rng.pick("F", "other"), None, "", " M"),
            "email": rng.pick(rng.email(), f"New{rng.randrange(9)}@mail.example"),
        },
        "new_adjusters": lambda: {
            "full_name": rng.mostly(" Padded ", None),
            "specialization": rng.pick("Auto", "GENERAL", None, "Boat"),
        },
        "new_claims": lambda: claim(
            rng.mostly(rng.skewed_id(30), None),
            rng.mostly(rng.skewed_id(150), None),
            rng.mostly(rng.pick(rng.day(), "2025-07-01"), None),
            adjuster_id=rng.pick(None, rng.skewed_id(9)),
            claim_amount=rng.mostly(
                rng.pick("1.005", "-1.005", "9999999999.994"), None, "9999999999.995"
            ),
            status=rng.status(),
        ),
        "new_fraud_flags": lambda: {
            "claim_id": rng.mostly(rng.skewed_id(9999), None),
            "flag_reason": rng.mostly("odd", "", "r" * 256),
            "risk_score": rng.pick(None, "-0.005", "999.994", "999.995"),
        },
    }
    envelopes = [
        {"insert_id": insert_id, "sent_at": "2025-07-01"} for insert_id in range(1, 91)
    ]
    return {
        name: rng.redelivered([make_row() | envelope for envelope in envelopes])
        for name, make_row in row_factories.items()
    }

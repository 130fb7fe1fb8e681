"""Tests for parsing raw feed text into column values. The malformed payloads and CSV lines are synthetic."""

from datetime import date
from decimal import Decimal

from claimlens.sources.feeds import (
    parse_applications,
    parse_signups,
    parse_submissions,
    violations_text,
)
from tests.books import application, signup, submission
from tests.compare import sorted_values


def parse_member(book, field_name, raw_values):
    messages = [
        submission(i, 1, **{field_name: text}) for i, text in enumerate(raw_values)
    ]
    parsed_df = parse_submissions(book(claim_submissions=messages).claim_submissions)
    return [
        row[1:]
        for row in sorted_values(
            parsed_df, "submission_id", field_name, violations_text()
        )
    ]


def test_amounts_are_rounded_before_range_check(book):
    cases = {
        " 12.345 ": (Decimal("12.35"), ""),
        "-12.345": (Decimal("-12.35"), ""),
        "0.00" + "4" + "9" * 60: (Decimal("0.00"), ""),
        "0" * 60 + "7": (Decimal("7.00"), ""),
        "9999999999.994": (Decimal("9999999999.99"), ""),
        "9999999999.995": (None, "claim_amount: range"),
        "9" * 60: (None, "claim_amount: range"),
        **dict.fromkeys(
            ["1e3", "+1", "1.", "1,5", "١", "1\n", "\t1"],
            (None, "claim_amount: format"),
        ),
        **dict.fromkeys([" ", None], (None, "claim_amount: required")),
    }
    assert parse_member(book, "claim_amount", cases) == list(cases.values())


def test_dates_must_be_valid_iso_dates(book):
    cases = {
        "2024-02-29": (date(2024, 2, 29), ""),
        "1000-01-01": (date(1000, 1, 1), ""),
        "": (None, ""),
        **dict.fromkeys(
            ["2023-02-29", "0999-12-31", "2024-2-9", "2024", "2024-02-09 10:00"],
            (None, "resolution_date: format"),
        ),
    }
    assert parse_member(book, "resolution_date", cases) == list(cases.values())


def test_domain_matching_is_case_insensitive_for_ascii_only(book):
    cases = {
        " under REVIEW": ("Under Review", ""),
        "Fraud ſuspected": (None, "status: domain"),
        None: (None, ""),
    }
    assert parse_member(book, "status", cases) == list(cases.values())


def test_length_limit_counts_bytes_for_descriptions_and_characters_for_names(book):
    descriptions = parse_member(book, "description", ["é" * 32_767, "é" * 32_768])
    assert [violations for _, violations in descriptions] == ["", "description: length"]
    signups_df = book(
        customer_signups=[
            signup(1, full_name="😀" * 100),
            signup(2, full_name="😀" * 101),
        ]
    ).customer_signups
    assert sorted_values(parse_signups(signups_df), "signup_id", violations_text()) == [
        (1, ""),
        (2, "full_name: length"),
    ]


def test_missing_fields_get_defaults_and_explicit_nulls_are_preserved(book):
    messages = [
        submission(1, 1),
        submission(2, 1, status=None, approved_amount=None),
        submission(3, 1, Status="Approved"),
    ]
    parsed_df = parse_submissions(book(claim_submissions=messages).claim_submissions)
    assert sorted_values(parsed_df, "submission_id", "status", "approved_amount") == [
        (1, "Pending", 0),
        (2, None, None),
        (3, "Pending", 0),
    ]


def test_unquoted_json_values_are_parsed_from_raw_text(book):
    template = submission(0, 1, claim_amount="?")
    messages = [
        template
        | {"submission_id": i, "payload": template["payload"].replace('"?"', text)}
        for i, text in enumerate(["12345678.905", "7", "1e3", "true", "[1]"])
    ]
    parsed_df = parse_submissions(book(claim_submissions=messages).claim_submissions)
    amounts = [
        row[1] for row in sorted_values(parsed_df, "submission_id", "claim_amount")
    ]
    assert amounts == [Decimal("12345678.91"), 7, None, None, None]


def test_nested_json_values_are_preserved_as_text(book):
    cases = {
        '{"status":5}': {"status": 5},
        '[{"claim_amount":1.5}]': [{"claim_amount": 1.5}],
        '{"status": 5}': '{"status": 5}',
    }
    assert parse_member(book, "description", cases.values()) == [
        (text, "") for text in cases
    ]


def test_payload_must_be_single_json_object(book):
    valid = submission(0, 1)["payload"]
    payloads = [
        None,
        "",
        "null",
        "7",
        f"[{valid}]",
        valid[:-1],
        valid + "}",
        valid + "]",
        f"{valid},{valid}",
        "{'a': 1}",
        *(
            head + tail
            for head in (valid, '{"status": 1}')
            for tail in (",null]", ",{}]", ",null] junk", ',{"a":[0')
        ),
    ]
    messages = [
        submission(i, None) | {"payload": payload} for i, payload in enumerate(payloads)
    ]
    parsed_df = parse_submissions(book(claim_submissions=messages).claim_submissions)
    assert sorted_values(parsed_df, violations_text()) == [
        ("payload: malformed",)
    ] * len(payloads)


def test_application_csv_lines_require_five_or_six_fields(book):
    line = "home,2025-01-01,2024-01-01,-5,1000"
    lines = [line, line + ",", line + ", expired", line + ",,", "Home,2025-01-01", None]
    applications_df = book(
        policy_applications=[application(*pair) for pair in enumerate(lines)]
    ).policy_applications
    parsed_rows = sorted_values(
        parse_applications(applications_df),
        "application_id",
        "status",
        violations_text(),
    )
    assert [row[1:] for row in parsed_rows[:3]] == [
        ("Active", ""),
        (None, ""),
        ("Expired", ""),
    ]
    assert [row[2] for row in parsed_rows[3:]] == ["csv_line: malformed"] * 3

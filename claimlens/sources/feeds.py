"""Parse raw signup, application and submission messages into typed rows.

Each parser takes deduplicated messages and returns one row per message with its ID, the original
`message` as a struct, the typed columns, and `violations`: a (`column_name`, `rule`) pair per failed check.
Strings are trimmed of spaces, and empty strings become null. Defaults apply to omitted fields, not explicit nulls.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    col,
    concat_ws,
    get,
    lit,
    map_contains_key,
    split,
    struct,
    transform,
    trim,
    when,
)

from claimlens.functions.column_rules import (
    find_violation,
    find_text_violation,
    parse_json_map,
    parse_value,
)
from claimlens.functions.text import null_if_empty
from claimlens.operators.frames import evaluate_once
from claimlens.schema import CLAIMS, CUSTOMERS, POLICIES, Field

MALFORMED = "malformed"

_SIGNUP_FIELDS = CUSTOMERS.pick(
    "full_name", "dob", "gender", "city", "state", "email", "phone"
)
_APPLICATION_FIELDS = POLICIES.pick(
    "policy_type",
    "start_date",
    "end_date",
    "premium_amount",
    "coverage_amount",
    "status",
)
_SUBMISSION_IDS = CLAIMS.pick("claim_id", "policy_id", "adjuster_id")
_PAYLOAD_FIELDS = tuple(
    field for field in CLAIMS.fields if field not in _SUBMISSION_IDS
)


def parse_signups(signups: DataFrame) -> DataFrame:
    """Parse customer signups, which have one string column per customer field."""
    raw_cols = {field: col(field.name) for field in _SIGNUP_FIELDS}
    return _parse_messages(_with_message_struct(signups), "signup_id", (), raw_cols)


def parse_applications(applications: DataFrame) -> DataFrame:
    """Parse policy applications from unquoted CSV lines. The trailing status field is optional."""
    split_df = evaluate_once(
        _with_message_struct(applications), {"parts": split("csv_line", ",")}
    )
    num_parts = array_size("parts")
    raw_cols = {
        field: _value_or_default(field, num_parts > index, get("parts", index))
        for index, field in enumerate(_APPLICATION_FIELDS)
    }
    parseable = num_parts.between(
        len(_APPLICATION_FIELDS) - 1, len(_APPLICATION_FIELDS)
    )
    return _parse_messages(
        split_df,
        "application_id",
        POLICIES.pick("customer_id"),
        raw_cols,
        envelope=("csv_line", parseable),
    )


def parse_submissions(submissions: DataFrame) -> DataFrame:
    """Parse claim submissions, which have three ID columns and a JSON payload with the remaining claim fields."""
    payload_map = parse_json_map(
        col("payload"), [field.name for field in _PAYLOAD_FIELDS]
    )
    payload_df, payload_map = evaluate_once(
        _with_message_struct(submissions), {"members": payload_map}
    ), col("members")
    raw_cols = {
        field: _value_or_default(
            field, map_contains_key(payload_map, field.name), payload_map[field.name]
        )
        for field in _PAYLOAD_FIELDS
    }
    return _parse_messages(
        payload_df,
        "submission_id",
        _SUBMISSION_IDS,
        raw_cols,
        envelope=("payload", payload_map.isNotNull()),
    )


def violations(checks: Mapping[str, Column]) -> Column:
    """Build an array of (`column_name`, `rule`) structs for the checks that return a non-null rule."""
    return F.filter(
        array(*(_violation(*check) for check in checks.items())),
        lambda v: v.rule.isNotNull(),
    )


def parse_outcome() -> Column:
    """Return `malformed` or `invalid` for a parsed row with violations, otherwise null."""
    first_violation = get("violations", 0)
    return when(first_violation.rule == MALFORMED, MALFORMED).when(
        first_violation.isNotNull(), "invalid"
    )


def violations_text() -> Column:
    """Format a parsed row's violations as a human-readable string, such as `dob: format; gender: domain`."""
    return array_join(
        transform("violations", lambda v: concat_ws(": ", v.column_name, v.rule)), "; "
    )


def _with_message_struct(messages: DataFrame) -> DataFrame:
    return messages.withColumn("message", struct(*messages.columns))


def _value_or_default(field: Field, is_present: Column, raw_col: Column) -> Column:
    return (
        raw_col
        if field.default is None
        else when(is_present, raw_col).otherwise(str(field.default))
    )


def _violation(column_name: str, rule: Column) -> Column:
    return struct(lit(column_name).alias("column_name"), rule.alias("rule"))


def _parse_messages(
    messages: DataFrame,
    message_id_col: str,
    id_fields: Sequence[Field],
    raw_cols: Mapping[Field, Column],
    envelope: tuple[str, Column] | None = None,
) -> DataFrame:
    """Parse the strings in `raw_cols` and validate them along with the already typed `id_fields`.

    `envelope` is the name of the column the strings were extracted from and a condition for whether it is parseable.
    """
    passthrough_cols = [message_id_col, "message", *(field.name for field in id_fields)]
    envelope_name, parseable = envelope or ("message", lit(True))
    trimmed_df = messages.select(
        *passthrough_cols,
        parseable.alias("readable"),
        *(
            null_if_empty(trim(raw_col)).alias(f"{field.name}_text")
            for field, raw_col in raw_cols.items()
        ),
    )
    typed_df = evaluate_once(
        trimmed_df,
        {
            field.name: parse_value(field, col(f"{field.name}_text"))
            for field in raw_cols
        },
    )

    checks = {field.name: find_violation(field, col(field.name)) for field in id_fields}
    checks |= {
        field.name: find_text_violation(
            field, col(f"{field.name}_text"), col(field.name)
        )
        for field in raw_cols
    }
    malformed_violations = array(_violation(envelope_name, lit(MALFORMED)))
    validated_df = evaluate_once(
        typed_df,
        {
            "violations": when(col("readable"), violations(checks)).otherwise(
                malformed_violations
            )
        },
    )
    return validated_df.select(
        *passthrough_cols, *(field.name for field in raw_cols), "violations"
    )

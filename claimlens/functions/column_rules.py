"""Expressions that validate stored values and raw feed text against the column rules in `claimlens.schema`."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    create_map,
    from_json,
    get,
    length,
    lit,
    lower,
    map_zip_with,
    octet_length,
    regexp_replace,
    sha2,
    size,
    transform,
    when,
)

from claimlens.schema import Field

# The only date and amount formats accepted in feeds.
_DATE_PATTERN = r"\A[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"

_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def find_violation(field: Field, value: Column) -> Column:
    """Return the rule that a typed value violates (required, domain or length), or null if it is valid."""
    violation = when(
        value.isNull(), lit("required" if field.required else None).cast("string")
    )
    if field.domain:
        violation = violation.when(~value.isin(*field.domain), "domain")
    if field.max_chars:
        violation = violation.when(length(value) > field.max_chars, "length")
    if field.max_bytes:
        violation = violation.when(octet_length(value) > field.max_bytes, "length")
    return violation


def parse_value(field: Field, text: Column) -> Column:
    """Parse trimmed text into a value for the field, returning null if it can't be parsed.

    Amounts are rounded to cents, half away from zero. Domain matching is ASCII case-insensitive.
    """
    if field.type == "date":
        return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))
    if field.type.startswith("decimal"):
        return when(text.rlike(_DECIMAL_PATTERN), text.try_cast(field.type))
    if field.domain:
        domain_lookup = create_map(
            *(lit(item) for value in field.domain for item in (value.lower(), value))
        )
        return when(length(text) == octet_length(text), domain_lookup[lower(text)])
    return text


def find_text_violation(field: Field, text: Column, value: Column) -> Column:
    """Like `find_violation`, but for text and its `parse_value` result. Also reports format and range violations."""
    if field.type.startswith("decimal"):
        parse_error = when(text.rlike(_DECIMAL_PATTERN), "range").otherwise("format")
    else:
        parse_error = lit("domain" if field.domain else "format")
    return when(text.isNotNull() & value.isNull(), parse_error).otherwise(
        find_violation(field, value)
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, binding `value` to a lambda variable so that Spark evaluates it only once."""
    return transform(array(value), lambda x: func(x))[0]


def _parse_single_json_object(text: Column) -> Column:
    """Parse exactly one JSON object into a map, returning null for any other input.

    Spark ignores trailing content after a JSON value, so the text is wrapped in an array and followed by a sentinel.
    The sentinel holds the text's own hash, so the input can't forge it and close the array early. The hash is
    stored as a value rather than a key because the parser is slow on keys it hasn't seen before.
    """

    def parse_with_sentinel(digest: Column) -> Column:
        def extract_if_valid(elements: Column) -> Column:
            return when(
                (size(elements) == 2) & (get(elements, 1)["seal"] == digest),
                elements[0],
            )

        json_array = concat(lit("["), text, lit(',{"seal":"'), digest, lit('"}]'))
        return _evaluate_once(
            from_json(json_array, "array<map<string,string>>", _STRICT_JSON_OPTIONS),
            extract_if_valid,
        )

    return _evaluate_once(sha2(text, 256), parse_with_sentinel)


def parse_json_map(payload: Column, field_names: Sequence[str]) -> Column:
    """Parse `payload` into a map of strings, returning null unless it is exactly one JSON object.

    Spark would reformat unquoted numbers by converting them to doubles, so numbers in `field_names` are quoted before
    parsing. Quoting can also alter nested values, so those come from a separate parse of the original payload.
    """
    unquoted_number_pattern = (
        rf'("(?:{"|".join(field_names)})"\s*:\s*)({_JSON_NUMBER_PATTERN})(?=\s*[,}}])'
    )
    original_map = _parse_single_json_object(payload)
    quoted_map = _evaluate_once(
        regexp_replace(payload, unquoted_number_pattern, '$1"$2"'),
        _parse_single_json_object,
    )
    merged_map = map_zip_with(
        original_map,
        quoted_map,
        lambda _, original, quoted: when(
            original.rlike(r"\A[\[{]"), original
        ).otherwise(quoted),
    )
    has_number = payload.rlike(r":\s*[-0-9]")
    has_nesting = payload.rlike(r":\s*[\[{]")
    return (
        when(~has_number, original_map)
        .when(has_nesting, merged_map)
        .otherwise(quoted_map)
    )

"""Extract validated and candidate PII mentions from text, along with their surrounding context."""

from __future__ import annotations

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    concat,
    forall,
    greatest,
    length,
    lit,
    md5,
    regexp_count,
    regexp_replace,
    regexp_substr,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from claimlens.llm.columns import let, extract_matches, scan_left
from claimlens.llm.pii.patterns import PII_PREFILTER_PATTERN, extract_context_patterns

IDENTIFIER = "identifier"

_KEY_RUN = "[A-Za-z0-9]{24,}+"
_KEY_CHANGES = 3
_KEY_VARIETY = 12
# Dates, year ranges and decimals look like identifiers but aren't PII.
_NON_PII_NUMBER_PATTERN = r"^(?:\d{4}[-/]\d\d[-/]\d\d|\d\d?[./-]\d\d?[./-]\d{4}|(?:19|20)\d\d-(?:19|20)\d\d|\d+\.\d+)$"


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ipv4_address(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(match: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    def passes_luhn_check(digits: Column) -> Column:
        values = transform(extract_matches(reverse(digits), "[0-9]"), luhn_value)
        return when(
            length(digits).between(14, 19),
            aggregate(values, lit(0), lambda acc, x: acc + x) % 10 == 0,
        )

    return let(_extract_digits(match), passes_luhn_check)


class Detector(NamedTuple):
    kind: str
    pattern: str
    accepts: Callable[[Column], Column]


# The lookbehinds and possessive quantifiers don't change what matches. They prevent quadratic backtracking and
# regex stack overflows on long runs of letters or digits.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: lit(True),
    ),
    Detector("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: length(_extract_digits(match)).between(10, 15),
    ),
    Detector(
        IDENTIFIER,
        r"(?<![\w.@/+-])(?=[A-Za-z_.@/+-]*+[0-9])[\w.@/+-]{5,}[A-Za-z0-9]",
        lambda match: ~match.rlike(_NON_PII_NUMBER_PATTERN),
    ),
)
BASE_KINDS = tuple(
    detector.kind for detector in DETECTORS if detector.kind != IDENTIFIER
)


def _looks_random(token: Column) -> Column:
    """Check whether a token looks like a generated key: a long, varied run with several digit-to-letter transitions."""
    run = regexp_substr(token, lit(_KEY_RUN))
    transitions = regexp_count(run, lit("[0-9][A-Za-z]"))
    unique_chars = size(array_distinct(split(run, "")))
    return (
        run.isNotNull() & (transitions >= _KEY_CHANGES) & (unique_chars >= _KEY_VARIETY)
    )


def _detect_matches(text: Column, rank: int, detector: Detector) -> Column:
    """Return one detector's accepted matches. Offsets are cumulative sums of the match and gap lengths."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_mention(ends: Column, index: Column) -> Column:
            return struct(
                (ends[index + 1] - length(matches[index])).alias("start"),
                lit(rank).alias("rank"),
                ends[index + 1].alias("end"),
                lit(detector.kind).alias("kind"),
                md5(matches[index]).alias("instance"),
                extract_context_patterns(gaps[index], gaps[index + 1]).alias(
                    "patterns"
                ),
                (
                    _looks_random(matches[index])
                    if detector.kind == IDENTIFIER
                    else lit(True)
                ).alias("is_seed"),
            )

        lengths = transform(
            matches, lambda match, index: length(gaps[index]) + length(match)
        )
        accepted = array_compact(
            transform(
                matches, lambda match, index: when(detector.accepts(match), index)
            )
        )
        return let(
            scan_left(lengths, operator.add),
            lambda ends: transform(accepted, lambda index: build_mention(ends, index)),
        )

    def locate_if_nonempty(matches: Column) -> Column:
        located = let(
            split(text, detector.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(size(matches) > 0, located).otherwise(array())

    return let(extract_matches(text, detector.pattern), locate_if_nonempty)


def _drop_covered_candidates(all_mentions: Column) -> Column:
    """Drop candidates that overlap a validated mention.

    A sweep line visits validated mentions at their start and candidates just before their end.
    """

    def to_event(mention: Column) -> Column:
        is_candidate = mention["kind"] == IDENTIFIER
        return struct(
            when(is_candidate, mention["end"] * 2 - 1)
            .otherwise(mention["start"] * 2)
            .alias("at"),
            when(~is_candidate, mention["end"]).alias("reach"),
            mention.alias("mention"),
        )

    def sweep(events: Column) -> Column:
        def drop_overlapping(max_ends: Column) -> Column:
            return F.filter(
                events,
                lambda e, index: e["reach"].isNotNull()
                | (max_ends[index] <= e["mention"]["start"]),
            )

        return let(scan_left(events["reach"], greatest), drop_overlapping)["mention"]

    return let(sort_array(transform(all_mentions, to_event)), sweep)


def mentions(text: Column) -> Column:
    """Return an array of the text's validated matches and the identifier-like tokens that don't overlap them.

    Each mention has `start` and `end` offsets in code points, its `kind` and that kind's `rank`, a digest of its text
    as `instance`, its context `patterns`, and `is_seed`, set if its format alone makes it a seed. Matches are leftmost
    and don't overlap within a kind; a match that fails validation is dropped without retrying its substrings.
    """
    all_mentions = concat(
        *(
            _detect_matches(text, rank, detector)
            for rank, detector in enumerate(DETECTORS)
        )
    )
    return when(
        text.rlike(PII_PREFILTER_PATTERN), _drop_covered_candidates(all_mentions)
    ).otherwise(array())

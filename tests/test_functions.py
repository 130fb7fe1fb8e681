"""Tests for column expressions, using exact arithmetic and Python's Unicode tables as references."""

import math
import sys
import unicodedata
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from claimlens.functions.bands import fraud_band, risk_tier, worklist_band
from claimlens.functions.dates import seconds_between, timestamp
from claimlens.functions.numbers import rounded_percent, rounded_ratio
from claimlens.functions.text import email_key, normalize_phone, strip_accents
from tests.compare import values


def evaluate(spark, expression, **columns):
    return [
        row[0]
        for row in spark.createDataFrame(pa.table(columns)).select(expression).collect()
    ]


def round_half_away_from_zero(fraction, places):
    magnitude = math.floor(abs(fraction) * 10**places + Fraction(1, 2))
    return Decimal(magnitude if fraction >= 0 else -magnitude).scaleb(-places)


CENTS_STRATEGY = st.one_of(st.integers(-2000, 2000), st.integers(-(10**17), 10**17))


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    pairs=st.lists(
        st.tuples(CENTS_STRATEGY, CENTS_STRATEGY), min_size=100, max_size=200
    )
)
@example(
    pairs=[
        (2300, 16_000),
        (-2300, 16_000),
        (1, 0),
        (4_999_999_999_999, 10**15),
        (4_999_999_999_999, 10**17),
    ]
)
def test_ratios_avoid_double_rounding(spark, pairs):
    amounts = {
        name: pa.array(
            [Decimal(value).scaleb(-2) for value in cents], pa.decimal128(22, 2)
        )
        for name, cents in zip("ab", zip(*pairs))
    }
    results = evaluate(
        spark,
        struct(
            rounded_ratio("a", "b"),
            rounded_ratio("a", "b", 1),
            rounded_percent("a", "b"),
        ),
        **amounts,
    )
    for (a, b), result in zip(pairs, results):
        expected = [
            (
                round_half_away_from_zero(Fraction(a * multiplier, b), places)
                if b
                else None
            )
            for multiplier, places in ((1, 2), (1, 1), (100, 2))
        ]
        assert list(result) == expected


def test_strip_accents_matches_unicode_decomposition(spark):
    # Use only characters defined in Unicode 3.2, which every Java and Python version supports.
    characters = [
        character
        for character in map(chr, range(32, sys.maxunicode + 1))
        if unicodedata.ucd_3_2_0.category(character)[0] != "C"
    ]
    texts = [
        "".join(characters[start : start + 50])
        for start in range(0, len(characters), 50)
    ]
    expected = [
        "".join(
            char
            for char in unicodedata.normalize("NFD", text)
            if unicodedata.category(char)[0] != "M"
        )
        for text in texts
    ]
    assert evaluate(spark, strip_accents(col("text")), text=texts) == expected


def test_email_key_normalizes_padding_case_and_accents(spark):
    # These addresses are synthetic.
    emails = [
        " ZOË@mail.example ",
        "zoë@mail.example",
        "søren.groß@mail.example",
        "  ",
        None,
    ]
    expected = [
        "zoe@mail.example",
        "zoe@mail.example",
        "søren.groß@mail.example",
        None,
        None,
    ]
    assert evaluate(spark, email_key("email"), email=emails) == expected


def test_normalize_phone_requires_at_least_seven_ascii_digits(spark):
    phones = ["+999 (55) 12", "999-551", "١٢٣٤٥٦٧٨", None]
    assert evaluate(spark, normalize_phone("phone"), phone=phones) == [
        "9995512",
        None,
        None,
        None,
    ]


def test_score_band_lower_bounds_are_inclusive(spark):
    scores = [None, 39.99, 40, 64.99, 65, 69.99, 70, 84.99, 85]
    expected_tiers = [
        "LOW",
        "LOW",
        "MEDIUM",
        "MEDIUM",
        "HIGH",
        "HIGH",
        "HIGH",
        "HIGH",
        "CRITICAL",
    ]
    assert evaluate(spark, risk_tier("score"), score=scores) == expected_tiers
    assert evaluate(spark, worklist_band("score"), score=scores) == [None] * 6 + [
        "AMBER",
        "AMBER",
        "RED",
    ]


def test_fraud_rates_of_exactly_ten_and_twenty_percent_are_amber(spark):
    bands = evaluate(
        spark,
        fraud_band("cases", "claims"),
        cases=[0, 99, 100, 200, 201],
        claims=[0] + [1000] * 4,
    )
    assert bands == ["GREEN", "GREEN", "AMBER", "AMBER", "RED"]


@pytest.mark.parametrize("start_hour", [0, 12])
def test_durations_ignore_session_time_zone_dst(sharded, start_hour):
    # In the session time zone, DST skips the hour after midnight on 8 September 2024.
    seconds = seconds_between(
        timestamp(datetime(2024, 9, 7, start_hour)),
        timestamp(datetime(2024, 9, 8, start_hour, 30)),
    )
    assert values(sharded.range(1).select(seconds)) == [(24.5 * 3600,)]

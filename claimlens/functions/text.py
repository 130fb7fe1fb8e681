"""Expressions that normalize user-entered text into match keys."""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    decode,
    floor,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    split,
    transform,
    translate,
    trim,
    unhex,
    when,
)

from claimlens.functions.numbers import ColumnOrName

# A Hangul syllable's code point encodes its leading consonant, vowel and optional trailing consonant.
_FIRST_SYLLABLE, _LAST_SYLLABLE = 0xAC00, 0xD7A3
_FIRST_LEAD = 0x1100
_FIRST_VOWEL = 0x1161
_NO_TAIL = 0x11A7
_VOWELS, _TAILS = 21, 28


def folded(text: ColumnOrName) -> Column:
    """Trim spaces and lowercase the text, preserving accents."""
    return lower(trim(text))


def null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def email_key(email: ColumnOrName) -> Column:
    """Build an email match key by trimming, lowercasing and stripping accents. Returns null if blank."""
    return strip_accents(lower(null_if_empty(trim(email))))


def normalize_phone(phone: ColumnOrName, min_digits: int = 7) -> Column:
    """Extract a phone number's digits. Values with fewer than `min_digits` count as placeholders and become null."""
    digits = regexp_replace(phone, "[^0-9]+", "")
    return when(length(digits) >= min_digits, digits)


def strip_accents(text: Column) -> Column:
    """Normalize the text to Unicode NFD and remove all combining marks."""
    unaccented = regexp_replace(
        translate(text, *_build_accent_translation()), r"\p{M}+", ""
    )
    return (
        when(length(text) == octet_length(text), text)
        .when(
            text.rlike(f"[{chr(_FIRST_SYLLABLE)}-{chr(_LAST_SYLLABLE)}]"),
            _decompose_hangul(unaccented),
        )
        .otherwise(unaccented)
    )


@functools.cache
def _build_accent_translation() -> tuple[str, str]:
    """Build the `F.translate` mapping for characters that decompose into one base character plus any combining marks."""
    composed, bases = [], []
    for character in filter(
        unicodedata.decomposition, map(chr, range(sys.maxunicode + 1))
    ):
        decomposed = unicodedata.normalize("NFD", character)
        base = "".join(
            part
            for part in decomposed
            if not unicodedata.category(part).startswith("M")
        )
        if len(base) == 1 and base != character:
            composed.append(character)
            bases.append(base)
    return "".join(composed), "".join(bases)


def _decompose_hangul(text: Column) -> Column:
    def decode_code_point(code_point: Column) -> Column:
        return decode(unhex(F.hex(code_point)), "UTF-16BE")

    def decompose_syllable(character: Column) -> Column:
        syllable_index = F.ascii(character) - _FIRST_SYLLABLE
        lead = decode_code_point(
            floor(syllable_index / (_VOWELS * _TAILS)) + _FIRST_LEAD
        )
        vowel = decode_code_point(
            floor(syllable_index / _TAILS) % _VOWELS + _FIRST_VOWEL
        )
        tail = when(
            syllable_index % _TAILS > 0,
            decode_code_point(syllable_index % _TAILS + _NO_TAIL),
        )
        is_syllable = syllable_index.between(0, _LAST_SYLLABLE - _FIRST_SYLLABLE)
        return when(is_syllable, concat_ws("", lead, vowel, tail)).otherwise(character)

    return array_join(transform(split(text, ""), decompose_syllable), "")

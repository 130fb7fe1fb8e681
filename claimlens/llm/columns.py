"""Column expressions for strings and arrays. All are subquadratic in the length of their input."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_remove,
    ceil,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    greatest,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    split,
    sqrt,
    substring,
    transform,
    translate,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def empty_if_null(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def count_characters(text: Column, char_class: str) -> Column:
    """Count characters matching a regex class, given without brackets. Removing non-matching runs is fastest."""
    return length(regexp_replace(text, f"[^{char_class}]++", ""))


def split_words(text: Column | str) -> Column:
    """Split on ASCII whitespace; null gives an empty array. A single-character delimiter avoids the regex engine."""
    normalized = empty_if_null(text)
    for whitespace_char in "\t\n\v\f\r":
        normalized = replace(normalized, lit(whitespace_char), lit(" "))
    return array_remove(split(normalized, " "), "")


def word_count(text: Column | str) -> Column:
    return F.size(split_words(text)).cast("bigint")


def ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Otherwise, lambdas re-evaluate it for every array element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def scan_left(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan starting from 0. Element i aggregates the first i values, so n values give n + 1 elements.

    Appending copies the array, so results are accumulated in blocks of about sqrt(n) elements.
    """

    def get_last(array: Column) -> Column:
        return element_at(array, -1)

    def scan(items: Column) -> Column:
        size = greatest(F.size(items), lit(1))
        block_size = ceil(sqrt(size)).cast("int")

        def add_block(blocks: Column, block_start: Column) -> Column:
            states = aggregate(
                F.slice(items, block_start, block_size),
                F.array(get_last(get_last(blocks))),
                lambda acc, item: array_append(acc, combine(get_last(acc), item)),
            )
            return array_append(blocks, F.slice(states, 2, block_size))

        initial_blocks = F.array(F.array(lit(0).cast("bigint")))
        return flatten(
            aggregate(sequence(lit(1), size, block_size), initial_blocks, add_block)
        )

    return let(values, scan)


def substrings(text: Column, spans: Column) -> Column:
    """Extract the substring for each span (`start`, `end`: zero-based code point offsets, end exclusive).

    Finding a code point in UTF-8 requires scanning from the first byte, so slicing uses fixed-width UTF-32.
    """

    def extract_span(utf32: Column, span: Column) -> Column:
        span_bytes = substring(
            utf32,
            (span["start"] * 4 + 1).cast("int"),
            ((span["end"] - span["start"]) * 4).cast("int"),
        )
        # The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
        return decode(concat(lit(_UTF32_BYTE_ORDER_MARK), span_bytes), "UTF-32")

    return let(
        encode(text, "UTF-32"),
        lambda utf32: transform(spans, lambda span: extract_span(utf32, span)),
    )

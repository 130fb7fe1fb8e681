"""Extract lexical patterns (`number: _`, `policy number: _`, `number: _ was`) and count their background frequency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    broadcast,
    concat,
    count,
    inline,
    lit,
    lower,
    regexp_replace,
    regexp_substr,
    size,
    split,
    stack,
    when,
    xxhash64,
)

from claimlens.functions.numbers import zero_if_null
from claimlens.llm.columns import empty_if_null
from claimlens.llm.frames import MAX_BROADCAST_IDS

# A text can only contain a PII mention if it has a digit or an at sign.
PII_PREFILTER_PATTERN = r"\A[^0-9@]*+[0-9@]"

_CONTEXT_CHARS = 48
_GAP_PATTERN = r"[^\p{L}\n]{0,4}"
_CONTEXT_WORD_PATTERN = r"(?<!\p{L})\p{L}++"
_CANDIDATE_TOKEN_PATTERN = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"


def _build_pattern_variants(
    left_unigram: Column, left_bigram: Column, right_unigram: Column
) -> list[Column]:
    slot = lit("_")
    return [
        concat(left_unigram, slot),
        concat(left_bigram, slot),
        concat(left_unigram, slot, right_unigram),
    ]


def extract_context_patterns(before: Column, after: Column) -> Column:
    """Return a mention's context patterns from the text before and after it. Patterns never cross a line break."""
    left = lower(F.right(before, lit(_CONTEXT_CHARS)))
    right = lower(F.left(after, lit(_CONTEXT_CHARS)))
    left_unigram = regexp_substr(left, lit(rf"{_CONTEXT_WORD_PATTERN}{_GAP_PATTERN}\z"))
    left_bigram = regexp_substr(
        left, lit(rf"(?:{_CONTEXT_WORD_PATTERN}{_GAP_PATTERN}){{2}}\z")
    )
    right_unigram = regexp_substr(
        right, lit(rf"^{_GAP_PATTERN}{_CONTEXT_WORD_PATTERN}")
    )
    return array_compact(
        array(*_build_pattern_variants(left_unigram, left_bigram, right_unigram))
    )


def _extract_background_patterns(texts: DataFrame) -> DataFrame:
    """Return the hash of each pattern around an ordinary word as `context`. Candidate PII tokens act as line breaks."""
    text = empty_if_null("text")
    masked_text = lower(
        when(
            text.rlike(PII_PREFILTER_PATTERN),
            regexp_replace(text, _CANDIDATE_TOKEN_PATTERN, "\n"),
        ).otherwise(text)
    )
    # Padding lines give every real word two words before it and one after. Gap i lies between words i - 1 and i.
    padded = texts.select(concat(lit("x\nx\n"), masked_text, lit("\nx")).alias("text"))
    tokenized = padded.select(
        split("text", r"\P{L}++").alias("words"),
        split("text", r"\p{L}++").alias("gaps"),
    )

    def slice_from(name: str, start: int) -> Column:
        return F.slice(name, start, size("words") - 3).alias(f"{name}_{start}")

    context_arrays = [
        *(slice_from("words", start) for start in (1, 2, 4)),
        *(slice_from("gaps", start) for start in (2, 3, 4)),
    ]
    left_unigram = concat("words_2", "gaps_3")
    variants = _build_pattern_variants(
        left_unigram,
        concat("words_1", "gaps_2", left_unigram),
        concat("gaps_4", "words_4"),
    )
    hashes = stack(lit(len(variants)), *map(xxhash64, variants))
    return tokenized.select(inline(arrays_zip(*context_arrays))).select(
        hashes.alias("context")
    )


def with_background_counts(
    patterns: DataFrame, texts: DataFrame, max_broadcast: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Add `ordinary_uses`, the number of times each materialized `pattern` occurs around an ordinary word in `texts`.

    With at most `max_broadcast` patterns, their hashes are broadcast to filter out other contexts before aggregating.
    """
    hashed_patterns = patterns.withColumn("context", xxhash64("pattern"))
    contexts = _extract_background_patterns(texts)
    if patterns.count() <= max_broadcast:
        contexts = contexts.join(
            broadcast(hashed_patterns.select("context")), "context", "left_semi"
        )
    pattern_counts = hashed_patterns.join(
        contexts.groupBy("context").agg(count("*").alias("ordinary_uses")),
        "context",
        "left",
    )
    return pattern_counts.select(
        *patterns.columns, zero_if_null("ordinary_uses").alias("ordinary_uses")
    )

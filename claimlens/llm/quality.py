"""Document quality rules with cutoffs calibrated to bound the false rejection rate.

The cutoffs are chosen by learn-then-test (Angelopoulos et al., 2021). For each stratum and combination of candidate
cutoffs, the null hypothesis is that the false rejection rate is too high. An exact binomial test on labelled
documents, Bonferroni-corrected over all strata and combinations, certifies a set of combinations simultaneously.
Any certified combination can then be selected, even using the same labels, without weakening the guarantee.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    from_json,
    get,
    least,
    length,
    lit,
    max_by,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from claimlens.llm.binomial import lower_tail, upper_bound
from claimlens.llm.columns import (
    WORD_PATTERN,
    count_characters,
    let,
    empty_if_null,
    split_words,
)
from claimlens.llm.frames import join_lookup, with_struct_fields
from claimlens.operators.frames import unique_column_name
from claimlens.operators.skew import fits_broadcast
from claimlens.sources.scratch import materialize

MIN_WORDS = 10
MAX_REPEATED_PCT = 20
SYMBOLS = "#*$%&|<>"

# Each signal is a ratio of two count columns: (numerator, denominator).
SIGNALS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "stutters_per_word": ("n_stutters", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "mean_word_length": ("word_chars", "n_words"),
}
CANDIDATE_CUTOFFS = {
    "symbols_per_word": (0.8, 0.3, 0.1),
    "stutters_per_word": (0.6, 0.4, 0.2),
    "capital_share": (0.7, 0.5, 0.3),
    "duplicate_line_share": (0.7, 0.5, 0.3),
    "mean_word_length": (10.0,),
}

_WINDOW = 5
# For sorting, the low bits of an n-gram's hash are replaced by its start position.
_START_POSITION_MASK = (1 << 31) - 1


@dataclass(frozen=True)
class RiskPolicy:
    """Calibration target: with probability `confidence`, every stratum stays within `max_false_rejection`.

    The guarantee covers the chosen cutoffs jointly, but not the two fixed base rules. It assumes that the labelled
    documents are an independent random sample of their stratum.
    """

    stratum: str = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.9
    cutoffs: Mapping[str, Sequence[float]] = field(
        default_factory=CANDIDATE_CUTOFFS.copy
    )

    def __post_init__(self) -> None:
        if not (
            0 < self.max_false_rejection < 1
            and 0.5 < self.confidence < 1
            and 0 < len(self.checks) < 64
        ):
            raise ValueError(
                "Expected a rejection rate in (0, 1), a confidence in (0.5, 1) and 1 to 63 cutoffs."
            )

    @property
    def checks(self) -> list[tuple[int, str, float]]:
        """A (bit, signal, cutoff) tuple for each candidate. Within a signal, stricter cutoffs have higher bits."""
        pairs = [
            (name, cutoff)
            for name, cutoffs in self.cutoffs.items()
            for cutoff in sorted(cutoffs, reverse=True)
        ]
        return [
            (1 << index, name, cutoff) for index, (name, cutoff) in enumerate(pairs)
        ]

    @property
    def settings(self) -> list[int]:
        """Bitmasks of all non-empty combinations with at most one cutoff per signal."""
        choices = [
            [0, *(bit for bit, name, _ in self.checks if name == signal)]
            for signal in self.cutoffs
        ]
        return [sum(bits) for bits in itertools.product(*choices) if any(bits)]


def _filter_adjacent_duplicates(
    ordered: Column, key: Callable[[Column], Column]
) -> Column:
    def has_adjacent_duplicate(keys: Column, index: Column) -> Column:
        return (keys[index] == get(keys, index - 1)) | (
            keys[index] == get(keys, index + 1)
        )

    def keep_duplicates(entries: Column) -> Column:
        return let(
            transform(entries, key),
            lambda keys: F.filter(
                entries, lambda _, index: has_adjacent_duplicate(keys, index)
            ),
        )

    return let(ordered, keep_duplicates)


def _window_hashes(words: Column) -> Column:
    """Hash each 5-gram by combining word hashes into 2-gram, 4-gram and finally 5-gram hashes."""
    hashes = transform(words, lambda word: xxhash64(word))
    for offset, shift in ((1, 1), (2, 3), (1, 7)):
        hashes = let(
            hashes,
            lambda partial_hashes: zip_with(
                F.slice(partial_hashes, 1, size(partial_hashes) - offset),
                F.slice(partial_hashes, 1 + offset, size(partial_hashes)),
                lambda left, right: shiftleft(left, shift).bitwiseXOR(right),
            ),
        )
    return hashes


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate 5-grams. Hash matches are compared by text to rule out collisions."""

    def build_ngram(start: Column) -> Column:
        ngram = concat_ws(" ", *(words[start + offset] for offset in range(_WINDOW)))
        return struct(ngram.alias("window"), start.alias("start"))

    def accumulate_coverage(acc: Column, start: Column) -> Column:
        return array(acc[0] + least(lit(_WINDOW), start - acc[1]), start)

    def count_covered_words(hashes: Column) -> Column:
        packed_hashes = transform(
            hashes,
            lambda value, start: value.bitwiseAND(~_START_POSITION_MASK).bitwiseOR(
                start
            ),
        )
        candidates = _filter_adjacent_duplicates(
            sort_array(packed_hashes),
            lambda value: value.bitwiseAND(~_START_POSITION_MASK),
        )
        starts = transform(
            candidates, lambda value: value.bitwiseAND(_START_POSITION_MASK).cast("int")
        )
        duplicates = _filter_adjacent_duplicates(
            sort_array(transform(starts, build_ngram)), lambda entry: entry["window"]
        )
        n_covered = aggregate(
            sort_array(duplicates["start"]), lit([0, -_WINDOW]), accumulate_coverage
        )[0]
        return when(size(array_distinct(hashes)) < size(hashes), n_covered).otherwise(0)

    return when(
        size(words) > _WINDOW, let(_window_hashes(words), count_covered_words)
    ).otherwise(0)


def measure(docs: DataFrame, repeats: bool = True) -> DataFrame:
    """Add the count columns used by the quality rules, overwriting existing columns with the same names.

    `repeats=False` skips the expensive `n_repeat_words`, which only `apply_quality_rules` needs. Null text is treated
    as empty, and only lines that contain a word are counted.
    """
    text = empty_if_null("text")

    def compute_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_characters(text, SYMBOLS),
            "n_capitals": count_characters(text, r"\p{Lu}"),
            "n_stutters": size(
                F.filter(words, lambda word, index: word == get(words, index - 1))
            ),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
        }
        if repeats:
            counts["n_repeat_words"] = _count_repeated_words(words)
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return with_struct_fields(
        docs,
        let(
            split_words(text),
            lambda words: let(lines_with_words, partial(compute_counts, words)),
        ),
    )


def _signal_ratio(name: str) -> Column:
    return coalesce(try_divide(*SIGNALS[name]), lit(0.0))


def _aggregate_holdout_counts(
    doc_metrics: DataFrame, labels: DataFrame, policy: RiskPolicy
) -> DataFrame:
    """Count `good` and `bad` documents by `stratum` and bitmask of `exceeded` candidate cutoffs."""
    doc_labels = (
        labels.groupBy("doc_id").agg((F.max("quality") > 0).alias("is_good")).dropna()
    )
    exceeded_mask = sum(
        when(_signal_ratio(name) > cutoff, bit).otherwise(0)
        for bit, name, cutoff in policy.checks
    )
    doc_masks = doc_metrics.select(
        "doc_id", col(policy.stratum).alias("stratum"), exceeded_mask.alias("exceeded")
    )
    holdout = doc_masks.distinct().join(doc_labels, "doc_id")
    count_exprs = [
        count_if("is_good").alias("good"),
        count_if(~col("is_good")).alias("bad"),
    ]
    return holdout.groupBy("stratum", "exceeded").agg(*count_exprs)


def calibrate(
    doc_metrics: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Choose each stratum's cutoffs from the output of `measure` and `labels` (`doc_id`, and `quality`: 1 good, 0 bad).

    Selects the certified setting with the highest accuracy on the labelled documents, breaking ties by the least
    strict. The result has the stratum, a struct of `cutoffs` (null disables a rule), the holdout counts, and
    `false_rejection_bound`, the corrected Clopper-Pearson bound. A stratum is omitted if it has too few labels
    to certify a setting (about 200 good documents are needed by default), or if no certified setting rejects more
    bad documents than good ones.

    Null is a separate stratum. Null labels and labels of unknown documents are ignored, duplicate rows count
    once, and a document with conflicting labels counts as good.
    """
    holdout_counts = materialize(_aggregate_holdout_counts(doc_metrics, labels, policy))
    settings = policy.settings
    n_hypotheses = max(holdout_counts.select("stratum").distinct().count(), 1) * len(
        settings
    )
    alpha = lit((1 - policy.confidence) / n_hypotheses)

    is_rejected = col("exceeded").bitwiseAND(col("setting")) != 0
    setting_stats = (
        holdout_counts.withColumn(
            "setting", explode(from_json(lit(str(settings)), "array<bigint>"))
        )
        .groupBy("stratum", "setting")
        .agg(
            F.sum("good").alias("n_good"),
            F.sum(when(is_rejected, col("good")).otherwise(0)).alias("good_rejected"),
            F.sum("bad").alias("n_bad"),
            F.sum(when(is_rejected, col("bad")).otherwise(0)).alias("bad_rejected"),
        )
    )
    good_rejected = col("good_rejected")
    n_good = col("n_good")
    net_gain = col("bad_rejected") - good_rejected
    certified = setting_stats.filter(
        (net_gain > 0)
        & (lower_tail(good_rejected, n_good, lit(policy.max_false_rejection)) <= alpha)
    )
    best_setting = max_by(struct("*"), struct(net_gain, -col("setting")))
    best_per_stratum = (
        certified.groupBy("stratum").agg(best_setting.alias("best")).select("best.*")
    )

    def decode_cutoff(signal: str) -> Column:
        signal_cutoffs = [
            (bit, cutoff) for bit, name, cutoff in policy.checks if name == signal
        ]
        return coalesce(
            *(
                when(col("setting").bitwiseAND(bit) != 0, float(cutoff))
                for bit, cutoff in signal_cutoffs
            )
        )

    thresholds = best_per_stratum.select(
        col("stratum").alias(policy.stratum),
        struct(
            *(decode_cutoff(signal).alias(signal) for signal in policy.cutoffs)
        ).alias("cutoffs"),
        *("n_good", "good_rejected", "n_bad", "bad_rejected"),
        upper_bound(good_rejected, n_good, alpha).alias("false_rejection_bound"),
    )
    return materialize(thresholds)


def apply_quality_rules(doc_metrics: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add `cutoffs`, `base_failed`, `failed_rules` and `kept` to the output of `measure`, using calibrated thresholds.

    The base rules reject texts with fewer than ten words (including null and empty texts) or with over 20% of their
    words in duplicate 5-grams. A signal equal to its cutoff passes. Each row is evaluated independently, including
    duplicates. Existing columns with the same names are overwritten.
    """
    stratum_col = thresholds.columns[0]
    signals = thresholds.schema["cutoffs"].dataType.names
    n_words = col("n_words")
    failed_rules = array(
        *(when(_signal_ratio(name) > col("cutoffs")[name], name) for name in signals)
    )
    return (
        join_lookup(
            doc_metrics,
            thresholds.select(stratum_col, "cutoffs"),
            stratum_col,
            spread_by="doc_id",
        )
        .withColumn(
            "base_failed",
            (n_words < MIN_WORDS)
            | (100 * col("n_repeat_words") > MAX_REPEATED_PCT * n_words),
        )
        .withColumn("failed_rules", array_compact(failed_rules))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
    )


def keep_good(
    docs: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Calibrate the cutoffs and return the rows that pass `apply_quality_rules`, with their original columns."""
    calibration_docs = (
        docs.join(labels, "doc_id", "left_semi")
        if fits_broadcast(labels.select("doc_id"))
        else docs
    )
    thresholds = calibrate(measure(calibration_docs, repeats=False), labels, policy)
    row_col = unique_column_name("_row", docs)
    return (
        apply_quality_rules(measure(docs.withColumn(row_col, struct("*"))), thresholds)
        .filter("kept")
        .select(f"{row_col}.*")
    )

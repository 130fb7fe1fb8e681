"""BPE encoding and decoding of text columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, greatest, lit, octet_length, when

from claimlens.llm.bpe.arrays import apply_conditionally, concatenate_list_groups
from claimlens.llm.bpe.transducer import Transducer, compile_lexicon
from claimlens.llm.bpe.vocabulary import Vocabulary
from claimlens.llm.sessions import with_small_arrow_batches
from claimlens.llm.workers import limit_batch_bytes
from claimlens.sources.shipping import ship_file, ship_library

LEXICON_WORDS = 500_000
LEXICON_WORD_BYTES = 48
_CHUNKS_PER_BATCH = 1 << 15
_MAX_PENDING_COUNTS = 1 << 19
_TEXT_BYTES_PER_BATCH = 1 << 21
_ID_BYTES_PER_BATCH = 1 << 20


def _split_chunks(texts: pa.Array) -> pa.ListArray:
    """Split texts into chunks on ASCII whitespace. No word or special token crosses a chunk boundary."""
    return pc.ascii_split_whitespace(texts.fill_null(""))


def _count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield partial chunk counts, aggregating across batches and flushing periodically to bound memory use."""

    def aggregate_pending() -> pa.Table:
        combined = pa.Table.from_struct_array(pa.chunked_array(pending))
        return combined.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )

    pending: list[pa.StructArray] = []
    for batch in limit_batch_bytes(batches, _TEXT_BYTES_PER_BATCH):
        pending.append(_split_chunks(batch["text"]).flatten().value_counts())
        if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
            yield aggregate_pending()
            pending.clear()
    if pending:
        yield aggregate_pending()


def _encode_batches(
    batches: Iterator[pa.Array], vocabulary: Vocabulary, lexicon_file: str
) -> Iterator[pa.ListArray]:
    """Encode texts to token ids, splitting each distinct chunk and encoding each distinct word once per batch."""
    lexicon = Transducer(SparkFiles.get(lexicon_file))

    def encode_words(words: pa.StringArray) -> pa.ListArray:
        lexicon_ids = lexicon.translate(words)
        in_lexicon = pc.greater(lexicon_ids.value_lengths(), 0)
        return apply_conditionally(
            words,
            in_lexicon,
            lambda _: lexicon_ids.filter(in_lexicon),
            vocabulary.merge,
        )

    for texts in limit_batch_bytes(batches, _TEXT_BYTES_PER_BATCH):
        chunks = _split_chunks(texts)
        distinct_chunks = chunks.flatten().dictionary_encode()
        words = vocabulary.words(distinct_chunks.dictionary)
        distinct_words = words.flatten().dictionary_encode()
        word_ids = encode_words(distinct_words.dictionary).take(distinct_words.indices)
        chunk_ids = concatenate_list_groups(word_ids, words.offsets).take(
            distinct_chunks.indices
        )
        yield concatenate_list_groups(chunk_ids, chunks.offsets)


def _decode_token_ids(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.StringArray:
    tokens = pa.array([*vocabulary.tokens, None], pa.string())
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    decoded_tokens = tokens.take(
        np.where((ids >= 0) & (ids < len(tokens)), ids, len(tokens) - 1)
    )
    offsets = np.append(0, id_lists.value_lengths().fill_null(0).to_numpy().cumsum())
    if decoded_tokens.null_count:
        offsets -= np.searchsorted(np.flatnonzero(decoded_tokens.is_null()), offsets)
    token_lists = pa.ListArray.from_arrays(
        offsets.astype(np.int32), decoded_tokens.drop_null(), mask=id_lists.is_null()
    )
    return pc.binary_join(token_lists, " ")


class Codec:
    """BPE codec that matches the tokenizers library's output, without added special tokens, padding or truncation.

    The constructor counts the words in the `text` column of `docs`, precomputes BPE merges for the frequent ones and
    compiles them into a transducer. A word is frequent if it occurs at least twice, and at least once per
    `lexicon_words` words of the corpus, which caps the lexicon at that size. Other words are merged on the fly, so
    the lexicon affects only performance and the codec can encode any text.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        docs: DataFrame,
        lexicon_words: int = LEXICON_WORDS,
    ):
        spark = docs.sparkSession
        ship_library(spark)
        self._vocabulary = spark.sparkContext.broadcast(vocabulary)
        entries = self._frequent_words(docs, lexicon_words).toArrow().to_pydict()
        self.lexicon_size = len(entries["word"])
        self._lexicon_file = ship_file(
            spark,
            ".lexicon",
            compile_lexicon(dict(zip(entries["word"], entries["ids"]))),
        )

    def _frequent_words(self, docs: DataFrame, lexicon_words: int) -> DataFrame:
        vocabulary = self._vocabulary

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk_counts in _count_chunks(batches):
                for chunks in limit_batch_bytes(
                    chunk_counts.to_batches(max_chunksize=_CHUNKS_PER_BATCH)
                ):
                    words = vocabulary.value.words(chunks["values"])
                    word_counts = chunks["counts_sum"].take(
                        words.value_parent_indices()
                    )
                    yield pa.record_batch(
                        {"word": words.flatten(), "uses": word_counts}
                    )

        @arrow_udf("array<int>")
        def merge(words: pa.Array) -> pa.Array:
            return vocabulary.value.merge(words)

        partial_counts = with_small_arrow_batches(docs.select("text")).mapInArrow(
            count_words, "word string, uses bigint"
        )
        counts = partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
        min_count = greatest(counts.agg(F.sum("uses")).scalar() / lexicon_words, lit(2))
        # The CASE stops the length filter from being pushed below the aggregation, so the total can reuse its shuffle.
        is_frequent = (
            when(octet_length("word") <= LEXICON_WORD_BYTES, col("uses")) >= min_count
        )
        return counts.filter(is_frequent).select("word", merge("word").alias("ids"))

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as an array of token ids. Null or blank text produces an empty array."""
        vocabulary = self._vocabulary
        lexicon_file = self._lexicon_file

        @arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return _encode_batches(batches, vocabulary.value, lexicon_file)

        return encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to tokens, joined by spaces because the tokenizer declares no decoder.

        Special tokens are included, null and unknown ids are skipped, and a null array decodes to null.
        """
        vocabulary = self._vocabulary

        @arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                _decode_token_ids(id_lists, vocabulary.value)
                for id_lists in limit_batch_bytes(batches, _ID_BYTES_PER_BATCH)
            )

        return decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and then decode the text, returning a struct of the token `ids` and the `decoded` text.

        Uses one Python worker per task, whereas keeping both results from separate calls would need two.
        """
        vocabulary = self._vocabulary
        lexicon_file = self._lexicon_file

        @arrow_udf("struct<ids:array<int>,decoded:string>")
        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in limit_batch_bytes(
                _encode_batches(batches, vocabulary.value, lexicon_file),
                _ID_BYTES_PER_BATCH,
            ):
                yield pa.StructArray.from_arrays(
                    [ids, _decode_token_ids(ids, vocabulary.value)], ["ids", "decoded"]
                )

        return round_trip(text)

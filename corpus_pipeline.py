"""Pipeline that converts raw documents to token ids: filter, deduplicate, redact, mix and encode.

Each stage takes a Spark session, the previous stage's output and the input directory. To run it as a job that
checkpoints each stage and resumes after an interruption:

    spark-submit corpus_pipeline.py INPUT TARGET
"""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from claimlens.llm import mixing, quality
from claimlens.llm.bpe import Codec
from claimlens.llm.frames import read
from claimlens.llm.jaccard import drop_near_duplicates
from claimlens.llm.pii import redact_personal_data
from claimlens.llm.queries import SOURCE_WEIGHTS, load_default_vocabulary
from claimlens.llm.sessions import bind_to_session, with_small_arrow_batches
from claimlens.session import build_session
from claimlens.sources.files import Folder
from claimlens.sources.scratch import materialize, scratch_scope

_INPUT_MARKER_FILE = "input.txt"


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents whose full text passes the base quality rules and the calibrated thresholds.

    Null and empty texts are dropped, and duplicate rows get the same result. Extra columns are preserved regardless
    of name. Empty input yields empty output.
    """
    return quality.keep_good(docs, read(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, choosing the smallest id. Full texts are compared.

    Null and blank texts are kept, and rows with a null id are dropped. Extra columns are preserved regardless of
    name. Empty input yields empty output.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secret keys in each row's full text with placeholders, and recompute `n_chars`.

    Null texts and duplicate rows are kept. Extra columns are preserved regardless of name. Empty input yields empty
    output.
    """
    return redact_personal_data(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, emitting each row zero to two times, unmodified and untruncated.

    A null source is its own group, a null text has zero size, and duplicate rows get the same sampling decision.
    Extra columns are preserved regardless of name. Empty input yields empty output.
    """
    return mixing.mix_sources(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row's full text, returning the token `ids`, the token count and a hash of the decoded text.

    Null and blank texts produce no tokens, and duplicate rows are kept. Only `doc_id`, `lang` and `source` are
    passed through from the input. Empty input yields empty output.
    """
    codec = Codec(load_default_vocabulary(), docs)
    passthrough_columns = ["doc_id", "lang", "source"]
    return (
        with_small_arrow_batches(docs)
        .select(*passthrough_columns, codec.round_trip("text").alias("tokens"))
        .select(
            *passthrough_columns,
            "tokens.ids",
            size("tokens.ids").cast("bigint").alias("n_tokens"),
            sha2("tokens.decoded", 256).alias("decoded_sha256"),
        )
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", redact),
    ("source_mix", mix),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet on shared storage."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = bind_to_session(materialize(stage(spark, docs, sf_dir)), spark)
    return docs


def _register_target_input(spark: SparkSession, target: str, sf_dir: str) -> None:
    """Record the input URI in the target's marker file. Raise if the target holds results from another input."""
    target_dir = Folder(spark, target)
    input_uri = Folder(spark, sf_dir).uri()
    existing_names = target_dir.names()
    if _INPUT_MARKER_FILE not in existing_names:
        if any(name in existing_names for name, _ in STAGES):
            raise ValueError(
                f"{target} has folders named like stages that this pipeline didn't write."
            )
        target_dir.create_text(_INPUT_MARKER_FILE, input_uri)
    elif (recorded_uri := target_dir.read_text(_INPUT_MARKER_FILE)) != input_uri:
        raise ValueError(f"{target} holds the results for {recorded_uri}.")


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, target: str
) -> dict[str, DataFrame]:
    """Like `run`, but checkpoint each stage as plain Parquet in `<target>/<stage>` and return the results by name.

    Each checkpoint is committed by a rename once fully written, and checkpointed stages are skipped. A rerun therefore
    resumes after an interruption, and changed input needs a new target. A stage's scratch tables are released when
    it ends. Partial output from an interrupted stage remains under `<target>/drafts` and is never read.
    """
    _register_target_input(spark, target, sf_dir)
    docs = read(spark, sf_dir, "documents")
    results = {}
    for name, stage in STAGES:
        checkpoint_dir = Folder(spark, f"{target}/{name}")
        if not checkpoint_dir.exists():
            staging_dir = Folder(spark, f"{target}/drafts/{uuid.uuid4().hex}")
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(staging_dir.uri())
            staging_dir.move_to(checkpoint_dir.uri())
        docs = results[name] = spark.read.parquet(checkpoint_dir.uri())
    return results


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact, mix and encode a corpus."
    )
    parser.add_argument(
        "input", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="the folder for the stages' results")
    options = parser.parse_args(arguments)
    for name, df in run_with_checkpoints(
        build_session(), options.input, options.target
    ).items():
        print(f"{name}: {df.count()} rows")


if __name__ == "__main__":
    main()

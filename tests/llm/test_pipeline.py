"""All documents in these tests are synthetic, including the email address and key they contain."""

import pytest
from pyspark.sql.functions import col, raise_error, size

import corpus_pipeline
from claimlens.llm.frames import read
from claimlens.sources.scratch import materialize
from tests.compare import sorted_values, values
from tests.llm.samples import DOCUMENTS_SCHEMA, documents, prose, with_clashing_columns

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_each_stage_processes_previous_stage_output(spark, folder_of):
    texts = dict(enumerate(prose(i, 80) for i in range(300)))
    texts |= {i: prose(i, 80).replace(" ", " ## ") for i in range(300, 320)}
    texts |= {
        400: None,
        401: "",
        402: texts[1],
        403: texts[2] + " more",
        404: f"{prose(404, 80)} me@mail.example",
    }
    rows = [
        (doc_id, text, None, (None, "a", "b")[doc_id % 3], len(text or ""))
        for doc_id, text in texts.items()
    ]
    docs = spark.createDataFrame(
        [*rows, rows[5], (None, prose(500, 80), None, "a", None)], DOCUMENTS_SCHEMA
    )
    docs = with_clashing_columns(docs, "kept", "component_id", "spans", "size", "ids")
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id < 300)) for doc_id in range(310)], LABELS_SCHEMA
    )
    input_dir = folder_of(documents=docs, labels=labels)

    results = [read(spark, input_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        assert results[-1].dtypes == docs.dtypes
        results.append(materialize(stage(spark, results[-1], input_dir)))
    _, filtered, deduplicated, redacted, mixed, encoded = results

    assert {doc_id for (doc_id,) in values(filtered, "doc_id")} == {
        *range(300),
        402,
        403,
        404,
        None,
    }
    assert [doc_id for (doc_id,) in sorted_values(deduplicated, "doc_id")] == [
        *range(300),
        404,
    ]
    expected = f"{prose(404, 80)} [EMAIL]"
    assert set(values(redacted, "text", "n_chars")) - set(
        values(deduplicated, "text", "n_chars")
    ) == {(expected, len(expected))}
    assert set(values(mixed)) <= set(values(redacted))
    source_counts = dict(values(mixed.groupBy("source").count()))
    assert (
        source_counts["a"] == 200
        and source_counts[None] < 100 < source_counts["b"] < 200
    )
    assert sorted_values(encoded, "doc_id") == sorted_values(mixed, "doc_id")
    assert (
        encoded.filter(
            (size("ids") != col("n_tokens")) | (col("n_tokens") < 80)
        ).count()
        == 0
    )


def test_all_stages_handle_long_text_and_column_collisions(spark, folder_of):
    key = "0a1b2c3d4e5f6a7b8c9d0e1f2a3b4c5d"
    long_text = prose(1, 150_000)
    texts = [
        f'{long_text} token = "{key}"',
        f"{long_text} and more",
        None,
        "",
        prose(2, 30),
    ]
    docs = with_clashing_columns(
        documents(spark, texts), "tokens", "digest", "words", "copies", "n_words"
    )
    input_dir = folder_of(
        documents=docs, labels=spark.createDataFrame([], LABELS_SCHEMA)
    )

    stages = dict(corpus_pipeline.STAGES)
    encode = stages.pop("token_ids")
    df = read(spark, input_dir, "documents")
    for stage in stages.values():
        df = materialize(stage(spark, df, input_dir))
    assert df.dtypes == docs.dtypes
    assert set(values(df, "text", "words")) == {
        (f'{long_text} token = "[IDENTIFIER]"', "mine"),
        (texts[4], "mine"),
    }

    encoded = materialize(encode(spark, docs, input_dir))
    assert encoded.columns == [
        "doc_id",
        "lang",
        "source",
        "ids",
        "n_tokens",
        "decoded_sha256",
    ]
    token_counts = dict(values(encoded, "doc_id", "n_tokens"))
    assert token_counts[0] > 150_000 and token_counts[2] == token_counts[3] == 0


def test_pipeline_handles_empty_corpus(spark, folder_of):
    input_dir = folder_of(
        documents=documents(spark, []), labels=spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert corpus_pipeline.run(spark, input_dir).count() == 0


def test_interrupted_run_resumes_at_failed_stage(
    spark, folder_of, tmp_path, monkeypatch, capsys
):
    stage_calls = []

    def first_stage(spark, docs, sf_dir):
        stage_calls.append("first")
        return materialize(docs.filter("doc_id > 0"))

    def second_stage(spark, docs, sf_dir):
        stage_calls.append("second")
        return docs.filter(
            raise_error("stopped").isNull() if len(stage_calls) == 2 else "doc_id < 2"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    input_dir = folder_of(documents=documents(spark, ["a", "b", "c"]))
    output_dir = tmp_path / "target"
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_with_checkpoints(spark, input_dir, str(output_dir))
    assert (output_dir / "first").exists() and not (output_dir / "second").exists()

    corpus_pipeline.main([input_dir, str(output_dir)])
    assert stage_calls == ["first", "second", "second"]
    assert capsys.readouterr().out == "first: 2 rows\nsecond: 1 rows\n"
    assert values(spark.read.parquet(str(output_dir / "second")), "text") == [("b",)]
    with pytest.raises(ValueError, match="holds the results for"):
        corpus_pipeline.run_with_checkpoints(
            spark, str(tmp_path / "other"), str(output_dir)
        )


def test_rejects_output_directories_not_written_by_pipeline(spark, tmp_path):
    (tmp_path / "target" / "token_ids").mkdir(parents=True)
    with pytest.raises(ValueError, match="didn't write"):
        corpus_pipeline.run_with_checkpoints(
            spark, str(tmp_path), str(tmp_path / "target")
        )

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, current_timezone, rpad

from claimlens.llm.jaccard import candidates, near_duplicate_groups
from claimlens.llm.sessions import (
    bind_to_session,
    with_small_arrow_batches,
    with_session_settings,
)
from claimlens.llm.workers import BATCH_BYTES
from tests.compare import sorted_values, values
from tests.llm.samples import documents, prose

TIME_ZONE_CONFIG_KEY = "spark.sql.session.timeZone"


def test_config_overrides_are_scoped_to_dataframe_and_other_settings_are_inherited(
    sharded,
):
    df = sharded.range(1)
    active_session = SparkSession.getActiveSession()
    rebound_df = with_session_settings(df, {TIME_ZONE_CONFIG_KEY: "Asia/Tokyo"})
    assert values(rebound_df, current_timezone()) == [("Asia/Tokyo",)]
    assert rebound_df.sparkSession.conf.getAll == sharded.conf.getAll | {
        TIME_ZONE_CONFIG_KEY: "Asia/Tokyo"
    }
    for original_session_df in (df, bind_to_session(rebound_df, sharded)):
        assert values(original_session_df, current_timezone()) == [
            ("America/Santiago",)
        ]
    assert SparkSession.getActiveSession() is active_session


@pytest.mark.parametrize("size", [0, 3])
def test_session_rebinding_preserves_nulls_and_duplicate_column_names(spark, size):
    df = spark.range(size).selectExpr("id", "nullif(id, 1) AS id", "'x' AS `a.b`")
    rebound_df = with_small_arrow_batches(df)
    assert rebound_df.schema == df.schema and rebound_df.collect() == df.collect()


def test_arrow_batches_stay_within_byte_limit_without_truncating_text(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})

    df = spark.range(300, numPartitions=1).select(
        rpad(col("id").cast("string"), 50_000, "x").alias("text")
    )
    counts, sizes = zip(
        *with_small_arrow_batches(df)
        .mapInArrow(measure_batches, "rows bigint, bytes bigint")
        .collect()
    )
    assert (
        sum(counts) == 300 and sum(sizes) >= 300 * 50_000 and max(sizes) <= BATCH_BYTES
    )


def test_jaccard_join_does_not_modify_caller_session_config(spark, monkeypatch):
    initial_conf = spark.conf.getAll
    conf_snapshots = []
    original_materialize = candidates.materialize

    def materialize_spy(df):
        conf_snapshots.append(spark.conf.getAll)
        return original_materialize(df)

    monkeypatch.setattr(candidates, "materialize", materialize_spy)
    groups_df = near_duplicate_groups(
        documents(spark, [prose(1, 60), prose(1, 60) + " more", prose(2, 60)])
    )
    assert groups_df.sparkSession is spark
    assert sorted_values(groups_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
    ]
    assert conf_snapshots and all(conf == initial_conf for conf in conf_snapshots)

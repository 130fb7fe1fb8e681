"""Check that bitmap prefilters drop non-matching rows before a shuffle, with no false negatives."""

from datetime import date

import pytest

from claimlens import open_tables
from claimlens.jobs.exports import export_dashboard
from claimlens.operators.sieve import (
    transform_matching,
    prefilter_matching,
    prefilter_duplicates,
)
from tests.books import claim, customer, flag, policy, write_dataset
from tests.compare import assert_same_rows, sorted_values

LOOKUP_KEYS = [None, -(2**63), -65, -1, 0, 63, 64, 250, 2**63 - 1]


def make_ids_df(spark, keys):
    return spark.createDataFrame([(key,) for key in keys], "id bigint").coalesce(2)


def test_prefilter_without_collisions_keeps_only_lookup_keys(sharded):
    filtered_df = prefilter_matching(
        sharded.range(-300, 300), make_ids_df(sharded, [-65, -1, 63, 64, 64]), "id"
    )
    assert sorted_values(filtered_df) == [(-65,), (-1,), (63,), (64,)]


@pytest.mark.parametrize("words", [1, 1009])
def test_transform_matching_equals_plain_join_regardless_of_bitmap_size(
    sharded, monkeypatch, words
):
    monkeypatch.setattr("claimlens.operators.sieve._WORDS", words)
    input_df = make_ids_df(sharded, [*LOOKUP_KEYS, *range(-300, 300)])
    lookup_df = make_ids_df(sharded, LOOKUP_KEYS).selectExpr("id", "1 AS mark")

    def join_lookup(df):
        return df.join(lookup_df, "id", "left")

    assert_same_rows(
        transform_matching(input_df, lookup_df, "id", join_lookup),
        join_lookup(input_df),
    )


def test_prefilter_duplicates_keeps_all_rows_with_duplicate_keys(sharded):
    input_df = make_ids_df(
        sharded, [*range(-500, 500), None, None, -1, 127, 130, 130, 200, 200, 200, 201]
    )
    counts_df = prefilter_duplicates(input_df, "id").groupBy("id").count()
    assert sorted_values(counts_df.filter("count > 1")) == [
        (None, 2),
        (-1, 2),
        (127, 2),
        (130, 3),
        (200, 4),
        (201, 2),
    ]
    assert counts_df.count() < 200


def test_export_avoids_shuffling_most_unflagged_unique_claims(
    sharded, tmp_path, rows_shuffled
):
    dataset_dir = write_dataset(
        tmp_path / "book",
        customers=[customer(1)],
        policies=[policy(1, status="Active")],
        claims=[
            *map(claim, range(5000)),
            claim(7, 1, "2024-06-02", status="Fraud Suspected"),
        ],
        fraud_flags=[flag(1, 7), flag(2, 7)],
    )
    tables = open_tables(sharded, dataset_dir)
    exported = {}
    num_shuffled = rows_shuffled(
        lambda: exported.update(
            export_dashboard(tables, tmp_path / "out", date(2025, 7, 1))
        )
    )
    assert 0 < num_shuffled < 1000
    assert sorted_values(
        exported["customer_360"], "total_claims", "lifetime_claimed_eur"
    ) == [(5000, 500_300)]
    assert sorted_values(exported["investigation_queue"], "claim_id", "flag_id") == [
        (7, 1),
        (7, 2),
    ]

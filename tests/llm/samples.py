"""Small inputs shared across tests. All content is synthetic."""

import random
import re

import duckdb

from claimlens.plain_sql import load_sql
from tests.compare import assert_same_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def prose(seed, num_words):
    """Generate random text whose words are very unlikely to repeat within a text or across seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(4, 8)))
        for _ in range(num_words)
    )


def plain_words(text):
    """Split text into words with a regular expression, for comparison against a benchmark."""
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def documents(spark, texts):
    """Build a documents DataFrame, using each text's index as its `doc_id`."""
    rows = [
        (doc_id, text, "en", "web", text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(3)


def with_clashing_columns(df, *names):
    """Add string columns with the given names and common helper column names, to test for name collisions."""
    return df.selectExpr(
        "*",
        *(f"'mine' AS `{name}`" for name in (*names, "_key", "_row", "_salt", "a.b")),
    )


def assert_matches_statement(df, query_name, data_dir, *tables):
    with duckdb.connect() as connection:
        for table in tables:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(load_sql(query_name)).to_arrow_table()
    assert_same_table(df.select(expected.column_names).toArrow(), expected)

"""Train the DOM node classifier and use it to extract main text from HTML pages."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, pmod, xxhash64

from claimlens.llm.extraction.boosting import BoostedTrees, fit_boosted_trees
from claimlens.llm.extraction.dom import LINE_BREAK, Forest
from claimlens.llm.extraction.features import NodeArrays, compute_node_features
from claimlens.llm.extraction.layouts import compose_page
from claimlens.llm.workers import limit_batch_bytes
from claimlens.sources.shipping import ship_library

# Bounds memory use: dense markup has one node per 10 bytes, and scoring takes about 1 KB per node.
_HTML_BYTES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Training:
    """Training configuration. The classifier is fitted on at most `max_nodes` labelled nodes.

    Nodes are drawn from `sampled_pages` corpus pages, the same number of hand-labelled pages, and `composed_pages`
    synthetic pages. Each page contributes at most `nodes_per_page` nodes.
    """

    sampled_pages: int = 200
    composed_pages: int = 1500
    nodes_per_page: int = 200
    trees: int = 80
    depth: int = 6
    seed: int = 0

    @property
    def max_nodes(self) -> int:
        return (2 * self.sampled_pages + self.composed_pages) * self.nodes_per_page


def decode_tree(parents: list[int], log_odds: np.ndarray) -> list[bool]:
    """Return the most likely node mask in which every selected node's parent is also selected.

    Parents must precede their children, and a root is its own parent. A bottom-up pass scores each node as its log
    odds plus its children's positive scores. A top-down pass selects nodes with a positive score and a selected parent.
    """
    scores = log_odds.tolist()
    for node in reversed(range(len(parents))):
        if scores[node] > 0 and parents[node] != node:
            scores[parents[node]] += scores[node]
    keep_mask = [score > 0 for score in scores]
    for node, parent in enumerate(parents):
        keep_mask[node] = keep_mask[node] and keep_mask[parent]
    return keep_mask


def _label_nodes(
    nodes: NodeArrays, main_texts: list[str | None]
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether each node contains main text, and whether its label is known.

    A page without ground truth is weakly labelled if it has exactly one article element, outside any boilerplate.
    """
    in_boilerplate = nodes.above(nodes.is_furniture()) > 0
    is_article = nodes.marks["article"]
    in_article = nodes.marks["run"] & (nodes.above(is_article) > 0) & ~in_boilerplate
    has_weak_label = ((nodes.below(is_article) == 1) & (nodes.below(in_article) > 0))[
        nodes.root
    ]
    main_lines = [set((text or "").split("\n")) - {""} for text in main_texts]
    in_main_text = np.array(
        [text in main_lines[page] for text, page in zip(nodes.forest.texts, nodes.page)]
    )
    text_nodes = np.flatnonzero(nodes.marks["run"])
    is_continuation = np.array(nodes.forest.gaps)[text_nodes] != LINE_BREAK
    for node in text_nodes[is_continuation | np.roll(is_continuation, -1)]:
        in_main_text[node] = nodes.forest.texts[node] in (
            main_texts[nodes.page[node]] or ""
        )
    has_ground_truth = np.array([text is not None for text in main_texts])[nodes.page]
    return (
        nodes.below(np.where(has_ground_truth, in_main_text, in_article)) > 0,
        has_ground_truth | has_weak_label,
    )


def _sample_pages(pages_df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Deterministically sample up to `sample_size` distinct pages by hash, prefiltering to keep the sort small."""
    page_hash = xxhash64(lit(seed), "html")
    modulus = max(math.floor(pages_df.count() / (2 * max(sample_size, 1))), 1)
    return (
        pages_df.filter(pmod(page_hash, lit(modulus)) == 0)
        .distinct()
        .orderBy(page_hash, "main_text")
        .limit(sample_size)
    )


def fit_extractor(
    pages_df: DataFrame,
    labelled_df: DataFrame | None = None,
    config: Training = Training(),
) -> BoostedTrees:
    """Fit a classifier that predicts whether a node contains main text. Training is deterministic.

    `pages_df` (`html`) is the corpus and may be empty. `labelled_df` (`html`, `main_text` with one block per line)
    is optional.
    """
    spark = pages_df.sparkSession
    ship_library(spark)

    def generate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            page_columns = zip(*map(compose_page, batch["id"].to_pylist()))
            yield pa.record_batch(
                [pa.array(column) for column in page_columns], ["html", "main_text"]
            )

    def featurize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches, _HTML_BYTES_PER_BATCH):
            nodes = NodeArrays(Forest(batch["html"].to_pylist()))
            labels, has_label = _label_nodes(nodes, batch["main_text"].to_pylist())
            offsets = np.arange(nodes.count) - nodes.root
            page_size = (nodes.end - nodes.root)[nodes.root]
            sampled = np.flatnonzero(
                has_label & (offsets % np.ceil(page_size / config.nodes_per_page) == 0)
            )
            features = compute_node_features(nodes)[:, sampled].T
            vectors = pa.FixedSizeListArray.from_arrays(
                features.ravel(), features.shape[1]
            ).cast(pa.list_(pa.float32()))
            page_ids = batch["page"].take(nodes.page[sampled])
            yield pa.record_batch(
                {
                    "page": page_ids,
                    "place": offsets[sampled],
                    "features": vectors,
                    "label": labels[sampled],
                }
            )

    first_seed = config.seed * config.composed_pages
    examples_df = spark.range(first_seed, first_seed + config.composed_pages)
    examples_df = examples_df.mapInArrow(
        generate_pages, "html string, main_text string"
    )
    unlabelled_df = pages_df.select("html", lit(None).cast("string").alias("main_text"))
    for source_df in (
        [unlabelled_df]
        if labelled_df is None
        else [unlabelled_df, labelled_df.select("html", "main_text")]
    ):
        examples_df = examples_df.unionByName(
            _sample_pages(source_df, config.sampled_pages, config.seed)
        )
    features_df = examples_df.withColumn(
        "page", xxhash64("html", "main_text")
    ).mapInArrow(
        featurize_pages,
        "page bigint, place bigint, features array<float>, label boolean",
    )
    sample = features_df.toArrow().sort_by(
        [("page", "ascending"), ("place", "ascending")]
    )
    if not sample.num_rows:
        raise ValueError("There are no labelled nodes to learn from.")
    feature_matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(sample.num_rows, -1)
        .T.copy()
    )
    return fit_boosted_trees(
        feature_matrix,
        sample["label"].to_numpy(),
        config.trees,
        config.depth,
        config.seed,
    )


def extract_main_text(pages_df: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add a `text` column with the article's blocks from the full `html`, in document order, one per line.

    Character references are decoded, and whitespace within a block, including `<br>`, collapses to one space.
    Scripts, styles, controls and hidden elements are always excluded. Null or empty HTML yields an empty string,
    and malformed markup is parsed on a best-effort basis. Rows are processed independently without a shuffle.
    An existing `text` column is overwritten.
    """
    ship_library(pages_df.sparkSession)

    @arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in limit_batch_bytes(batches, _HTML_BYTES_PER_BATCH):
            forest = Forest(batch.to_pylist())
            keep_mask = decode_tree(
                forest.parents,
                model.log_odds(compute_node_features(NodeArrays(forest))),
            )
            yield pa.array([forest.text_of(root, keep_mask) for root in forest.roots])

    return pages_df.withColumn("text", extract("html"))

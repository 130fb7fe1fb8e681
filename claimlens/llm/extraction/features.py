"""Vectorized DOM node features for a batch of pages."""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np

from claimlens.llm.extraction.dom import TEXT, Forest
from claimlens.llm.extraction.names import BOILERPLATE_CUES, NAME_CUES, read_names

TAG_GROUPS = {
    "article": "article",
    "main": "main",
    "furniture": "aside dialog footer form menu nav search",
    "header": "header",
    "title": "h1",
    "subtitle": "h2 h3 h4 h5 h6",
    "paragraph": "blockquote p pre",
    "list": "dd dl dt li ol ul",
    "table": "caption table tbody td tfoot th thead tr",
    "figure": "figcaption figure",
    "run": TEXT,
}
# Feature hashing buckets for all name tokens, so the model can learn site-specific names from labelled pages.
HASHED_TOKENS = [f"token_{bucket}" for bucket in range(24)]

_INDICATOR_FEATURES = [*TAG_GROUPS, *NAME_CUES, "doubtful", *HASHED_TOKENS]
_TAG_BITS = {
    tag: 1 << _INDICATOR_FEATURES.index(group)
    for group, tags in TAG_GROUPS.items()
    for tag in tags.split()
}


@lru_cache(1 << 12)
def _indicator_bitmask(tag: str, names: str) -> int:
    cues, is_ambiguous, tokens = read_names(names)
    hashed = {
        HASHED_TOKENS[zlib.crc32(token.encode()) % len(HASHED_TOKENS)]
        for token in tokens
    }
    return _TAG_BITS.get(tag, 0) + sum(
        1 << _INDICATOR_FEATURES.index(feature)
        for feature in [*cues, *hashed, *["doubtful"] * is_ambiguous]
    )


class NodeArrays:
    """Array representation of a DOM forest, with subtree, ancestor and child aggregations."""

    def __init__(self, forest: Forest):
        self.forest, self.count = forest, len(forest.tags)
        self.parent = np.array(forest.parents)
        self.end = np.array(forest.ends)
        roots = np.array(forest.roots)
        self.page = np.repeat(np.arange(len(roots)), self.end[roots] - roots)
        self.root = roots[self.page]
        bitmasks = np.fromiter(
            map(_indicator_bitmask, forest.tags, forest.names), np.int64
        )
        self.marks = {
            name: (bitmasks >> bit & 1).astype(bool)
            for bit, name in enumerate(_INDICATOR_FEATURES)
        }

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, self.count + 1)[:-1])

    def over_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.parent, values * (self.root != np.arange(self.count)), self.count
        )

    def page_share(self, values: np.ndarray) -> np.ndarray:
        """Normalize each value by the maximum in its page."""
        return _ratio(values, np.maximum.reduceat(values, self.forest.roots)[self.page])

    def is_furniture(self) -> np.ndarray:
        """Flag nodes whose tag or names suggest boilerplate. This heuristic can give false positives."""
        return np.any(
            [self.marks[name] for name in ("furniture", *BOILERPLATE_CUES)], axis=0
        )


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def compute_node_features(nodes: NodeArrays) -> np.ndarray:
    """Return a feature matrix of shape (n_features, n_nodes)."""
    forest = nodes.forest
    flags = nodes.marks
    parent = nodes.parent
    root = nodes.root
    node_chars = np.fromiter(map(len, forest.texts), np.int64)
    link_chars = np.array(forest.link_chars)
    n_punctuation = np.fromiter(
        (text.count(".") + text.count(",") for text in forest.texts), np.int64
    )
    n_chars = nodes.below(node_chars)
    n_runs = nodes.below(flags["run"])
    ones = np.ones(nodes.count)
    link_density = _ratio(nodes.below(link_chars), n_chars)
    text_share = nodes.page_share(n_chars)
    container = np.where(flags["run"], parent[parent], parent)
    density_features = [
        n_chars,
        n_runs,
        text_share,
        link_density,
        _ratio(n_chars, n_runs),
        _ratio(n_chars, nodes.below(ones + forest.inline_tags)),
        _ratio(nodes.below(n_punctuation), n_chars),
    ]

    n_children = nodes.over_children(ones)
    context_features = [
        nodes.above(ones),
        n_children[container],
        _ratio(n_chars, n_children)[container],
        _ratio(nodes.over_children(flags["paragraph"]), n_children)[container],
        _ratio(n_chars, n_chars[container]),
        link_density[container],
        text_share[container],
    ]

    # Comments and teasers are adjacent siblings with the same structure, each starting with a short non-heading line.
    next_node, first_child = (
        np.minimum(index, nodes.count - 1)
        for index in (nodes.end, np.arange(nodes.count) + 1)
    )
    structure_hash = np.fromiter(
        map(hash, zip(forest.tags, forest.names, n_runs.tolist())), np.int64
    )
    is_repeated = (
        (n_runs > 1)
        & (parent[next_node] == parent)
        & (structure_hash[next_node] == structure_hash)
    )
    is_repeated[next_node[is_repeated]] = True
    is_record = (
        is_repeated
        & (n_chars[first_child] < 50)
        & ~flags["subtitle"][first_child]
        & ~flags["table"]
    )
    context_features += [
        nodes.above(is_repeated),
        nodes.above(is_record),
        nodes.over_children(is_record)[container],
    ]

    # Use the element's content to disambiguate names such as `social-impact` or `related`.
    subtree_stats = (
        n_chars,
        np.round(link_density * 100),
        nodes.below(flags["subtitle"]),
        nodes.below(flags["paragraph"]),
    )
    context_features += [
        nodes.above(flags["doubtful"] * stat) for stat in subtree_stats
    ]

    # A boilerplate cue such as `has-sidebar` is a weak signal on an element that wraps the title or nearly all text.
    n_titles = nodes.below(flags["title"])
    is_boilerplate = nodes.is_furniture()
    boilerplate_depth = nodes.above(
        is_boilerplate & (n_titles == 0) & (text_share < 0.95)
    )
    in_article = nodes.above(flags["article"] | flags["main"]) > 0
    site_header_depth = nodes.above(
        (flags["header"] | flags["heading"]) & ~flags["content"] & ~in_article
    )
    is_candidate = (boilerplate_depth == 0) & (site_header_depth == 0)
    markup_features = [
        nodes.above(is_boilerplate),
        boilerplate_depth,
        site_header_depth,
        flags["run"],
        flags["content"],
    ]
    markup_features += [
        nodes.above(flags[name]) for name in _INDICATOR_FEATURES if name != "run"
    ]
    for name in ("article", "main", "content"):
        n_matches = nodes.below(flags[name] & is_candidate)
        markup_features += [
            n_matches > 0,
            (n_matches[root] > 0) & (n_matches == 0) & (nodes.above(flags[name]) == 0),
        ]

    # The article usually follows the page title, where non-link text is concentrated directly under one element.
    prose_chars = (node_chars - link_chars) * is_candidate
    prose_share = nodes.page_share(nodes.below(prose_chars))
    prose_concentration = nodes.page_share(
        nodes.over_children(nodes.over_children(prose_chars))
    )
    is_candidate_title = flags["title"] & is_candidate
    cumulative_titles = np.cumsum(is_candidate_title)
    preceding_prose = np.cumsum(prose_chars) - prose_chars
    n_child_titles = nodes.over_children(
        nodes.below(is_candidate_title) * (n_runs <= 2)
    ) * (n_runs > 2)
    layout_features = [
        prose_share,
        prose_share[container],
        prose_concentration[container],
        nodes.above(prose_concentration == 1),
        nodes.below(prose_concentration == 1),
        nodes.above(n_child_titles),
        nodes.below(is_candidate_title),
        nodes.below(is_candidate_title)[root],
        cumulative_titles[nodes.end - 1] - cumulative_titles[root],
        _ratio(preceding_prose - preceding_prose[root], nodes.below(prose_chars)[root]),
    ]
    return np.array(
        [*density_features, *context_features, *markup_features, *layout_features],
        np.float32,
    )

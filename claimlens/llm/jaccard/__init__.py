"""Exact Jaccard self-join on word shingles: similar pairs, per-document pair counts and near-duplicate groups."""

from claimlens.llm.jaccard.candidates import Limits
from claimlens.llm.jaccard.join import drop_near_duplicates, near_duplicate_groups
from claimlens.llm.jaccard.pairs import count_links, similar_pairs
from claimlens.llm.jaccard.similarity import Similarity

__all__ = [
    "Limits",
    "Similarity",
    "count_links",
    "drop_near_duplicates",
    "near_duplicate_groups",
    "similar_pairs",
]

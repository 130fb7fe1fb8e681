"""Importance resampling to select documents that resemble a target corpus (based on Xie et al., 2023)."""

from claimlens.llm.resampling.draws import Draw, rank_draws, resample
from claimlens.llm.resampling.weights import Features, importance_weights

__all__ = ["Draw", "Features", "importance_weights", "rank_draws", "resample"]

"""Detect overlap between training documents and benchmark items using winnowing (Schleimer et al., 2003)."""

from claimlens.llm.decontamination.overlaps import drop_contaminated, find_overlaps
from claimlens.llm.decontamination.winnowing import Winnowing

__all__ = ["Winnowing", "drop_contaminated", "find_overlaps"]

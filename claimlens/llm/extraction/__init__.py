"""Extract the main text of web pages by scoring DOM nodes with boosted trees and decoding tree-consistent labels."""

from claimlens.llm.extraction.extractor import (
    Training,
    extract_main_text,
    fit_extractor,
)

__all__ = ["Training", "extract_main_text", "fit_extractor"]

"""Byte-pair encoding backed by a memory-mapped lexicon of the corpus's frequent words."""

from claimlens.llm.bpe.codec import Codec
from claimlens.llm.bpe.vocabulary import Vocabulary

__all__ = ["Codec", "Vocabulary"]

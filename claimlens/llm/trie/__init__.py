"""Build a trie of shared conversation prefixes and measure the savings from computing each prefix only once."""

from claimlens.llm.trie.contraction import subtree_totals
from claimlens.llm.trie.endings import ending_digests
from claimlens.llm.trie.prefixes import Trie, prefix_trie

__all__ = ["Trie", "ending_digests", "prefix_trie", "subtree_totals"]

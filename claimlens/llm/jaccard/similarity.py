"""The Jaccard threshold for near duplicates and the size bounds derived from it. Uses integer arithmetic only."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Similarity:
    """Two documents are linked when their sets of `words`-word shingles have a Jaccard index of at least `percent`."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "Expected shingles of one word or more and a similarity of 50 to 100 percent."
            )

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the set of word shingles, lower-casing A-Z and splitting on ASCII whitespace.

        A non-blank text with too few words yields a single shingle.
        """
        words = text.lower().split()
        width = min(self.words, len(words))
        return set(map(b" ".join, zip(*(words[start:] for start in range(width)))))

    def links(self, overlap: int, size: int, other_size: int) -> bool:
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def smallest_partner(self, size: int) -> int:
        return -(-size * self.percent // 100)

    def slack(self, size: int) -> int:
        """Return the maximum number of a set's shingles that a matching set can be missing."""
        return size - self.smallest_partner(size)

    def largest_partner(self, size: int, num_missing: int) -> int:
        """Return the maximum size of a set that matches a set of `size` shingles while missing `num_missing` of them."""
        return (100 + self.percent) * (size - num_missing) // self.percent - size

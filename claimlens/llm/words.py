"""Word tokenization for benchmark comparisons, ignoring ASCII punctuation and ASCII case."""

from __future__ import annotations

_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def tokenize_words(text: bytes | None) -> list[bytes]:
    """Split UTF-8 text into runs of digits, letters and non-ASCII characters, lowercasing A-Z. Return [] for None."""
    return (text or b"").translate(_NORMALIZATION_TABLE).split()

"""A lowercasing BPE vocabulary with end-of-word suffixes: pre-tokenization and exact BPE merging."""

from __future__ import annotations

import heapq
import json
import re
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers, pre_tokenizers

from claimlens.llm.bpe.arrays import apply_conditionally, utf8_bytes

# This module implements these steps itself, so a tokenizer file must declare the same ones.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Latin text is already in NFC and is stable across Unicode versions. All other text goes through the tokenizers
# library, whose Unicode tables were used to build the vocabulary.
_MAX_LATIN_CODE_POINT = 0x17F
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x300))))
_NUMBERS = "".join(filter(str.isnumeric, map(chr, range(0x300))))
_LATIN_WORD_PATTERN = re.compile(
    rf"[{_LETTERS}]+| |'(?:s|t|re|ve|m|ll|d)|[{_NUMBERS}]|[^ \x85\xa0{_LETTERS}{_NUMBERS}]+"
)
_normalize = normalizers.Sequence(
    [normalizers.NFC(), normalizers.Lowercase()]
).normalize_str
_pre_tokenize = pre_tokenizers.Split(
    Regex(_WORD_PATTERN), "removed", invert=True
).pre_tokenize_str

# Words up to this length use the vectorized merge, whose cost is quadratic in word length.
_SHORT_WORD_BYTES = 48
_NO_MERGE = np.iinfo(np.int32).max


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if printable, otherwise the next unused one."""
    alphabet = set(pre_tokenizers.ByteLevel.alphabet())
    replacements = iter(sorted(symbol for symbol in alphabet if ord(symbol) > 255))
    return [
        chr(byte) if chr(byte) in alphabet else next(replacements)
        for byte in range(256)
    ]


def _pre_tokenize_latin(chunks: pa.StringArray) -> pa.ListArray:
    """Split all chunks into words in one regex pass, matching a space after each chunk as its delimiter."""
    matches = pa.array(
        _LATIN_WORD_PATTERN.findall(" ".join([*chunks.to_numpy(False), ""]).lower()),
        pa.string(),
    )
    is_word = pc.not_equal(matches, " ")
    chunk_ends = np.flatnonzero(pc.invert(is_word))
    return pa.ListArray.from_arrays(
        np.append(0, chunk_ends - np.arange(len(chunk_ends))), matches.filter(is_word)
    )


@dataclass(frozen=True)
class Vocabulary:
    """BPE lookup tables: `tokens` by id, ids of non-final and word-final bytes, and each merge's rank and result."""

    tokens: list[str | None]
    inner_ids: list[int]
    final_ids: list[int]
    ranks: dict[tuple[int, int], int]
    results: list[int]
    specials: dict[str, int]

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Load a JSON file saved by the tokenizers library. Raises ValueError if the tokenizer is unsupported."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        if (
            not model.get("end_of_word_suffix")
            or any(
                model.get(option)
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            or any(
                token[option]
                for token in added_tokens
                for option in ("normalized", "single_word")
            )
            or any(
                len(_pre_tokenize(token["content"])) < 2 or " " in token["content"]
                for token in added_tokens
            )
            or (config["normalizer"] or {}).get("normalizers") != _NORMALIZERS
            or (config["pre_tokenizer"] or {}).get("pretokenizers") != _PRE_TOKENIZERS
            or config["decoder"]
        ):
            raise ValueError(
                f"{path} is not a lower-casing BPE tokenizer with word ends."
            )
        specials = {token["content"]: token["id"] for token in added_tokens}
        token_to_id = model["vocab"] | specials
        symbols = _bytes_to_unicode()
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        id_to_token = {token_id: token for token, token_id in token_to_id.items()}
        return cls(
            tokens=[
                id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)
            ],
            inner_ids=[token_to_id[symbol] for symbol in symbols],
            final_ids=[
                token_to_id[symbol + model["end_of_word_suffix"]] for symbol in symbols
            ],
            ranks={
                (token_to_id[left], token_to_id[right]): rank
                for rank, (left, right) in enumerate(pairs)
            },
            results=[token_to_id[left + right] for left, right in pairs],
            specials=specials,
        )

    @cached_property
    def _special_patterns(self) -> list[str]:
        return [
            re.escape(token) for token in sorted(self.specials, key=len, reverse=True)
        ]

    def words(self, chunks: pa.StringArray) -> pa.ListArray:
        """Split chunks that contain no ASCII whitespace into normalized words. Each special token is its own word."""
        slow_path_pattern = "|".join(
            [rf"[^\x00-\x{{{_MAX_LATIN_CODE_POINT:x}}}]", *self._special_patterns]
        )
        return apply_conditionally(
            chunks,
            pc.match_substring_regex(chunks, slow_path_pattern),
            self._any_words,
            _pre_tokenize_latin,
        )

    def _any_words(self, chunks: pa.StringArray) -> pa.ListArray:
        def split_words(segment: str) -> list[str]:
            return (
                [segment]
                if segment in self.specials
                else [word for word, _ in _pre_tokenize(_normalize(segment))]
            )

        split_on_specials = re.compile(
            f"({'|'.join(self._special_patterns) or '(?!)'})"
        ).split
        words = [
            [
                word
                for segment in split_on_specials(chunk)
                for word in split_words(segment)
            ]
            for chunk in chunks.to_pylist()
        ]
        return pa.array(words, pa.list_(pa.string()))

    def merge(self, words: pa.StringArray) -> pa.ListArray:
        """Encode each word as token ids by merging its bytes, lowest rank first and leftmost on ties."""

        def merge_sequentially(batch: pa.StringArray) -> pa.ListArray:
            return pa.array(
                map(self._merge_one, batch.to_pylist()), pa.list_(pa.int32())
            )

        is_long = pc.greater(pc.binary_length(words), _SHORT_WORD_BYTES)
        is_special = pc.is_in(words, pa.array(list(self.specials), pa.string()))
        return apply_conditionally(
            words,
            pc.or_(is_long, is_special),
            merge_sequentially,
            self._merge_side_by_side,
        )

    @cached_property
    def _merge_tables(self) -> tuple[pd.Index, np.ndarray, np.ndarray]:
        pairs = pd.Index([left << 32 | right for left, right in self.ranks])
        return (
            pairs,
            np.array([*self.ranks.values(), _NO_MERGE]),
            np.array(self.results),
        )

    def _merge_side_by_side(self, words: pa.StringArray) -> pa.ListArray:
        """Run vectorized BPE, applying each word's best merge per step. A pair's rank is stored at its left symbol."""
        pairs, ranks, merged_ids = self._merge_tables
        offsets, data = utf8_bytes(words)
        starts = offsets[:-1]
        last_positions = offsets[1:] - 1
        # Append a sentinel that acts as every word's left and right neighbor and never merges.
        ids = np.append(np.array(self.inner_ids)[data], -1)
        ids[last_positions] = np.array(self.final_ids)[data[last_positions]]
        prev_pos = np.arange(-1, len(data))
        next_pos = np.arange(1, len(data) + 2)
        prev_pos[starts] = next_pos[last_positions] = next_pos[-1] = -1

        def get_priorities(positions: np.ndarray) -> np.ndarray:
            return (
                ranks[
                    pairs.get_indexer(ids[positions] << 32 | ids[next_pos[positions]])
                ]
                << 32
                | positions
            )

        priorities = get_priorities(np.arange(len(data)))
        while len(
            best_merges := (minima := np.minimum.reduceat(priorities, starts))[
                minima < _NO_MERGE << 32
            ]
        ):
            left = best_merges & 0xFFFFFFFF
            right = next_pos[left]
            ids[left], ids[right], priorities[right] = (
                merged_ids[best_merges >> 32],
                -1,
                _NO_MERGE << 32,
            )
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            changed = np.concatenate([left, prev_pos[left][prev_pos[left] >= 0]])
            priorities[changed] = get_priorities(changed)
        remaining = np.flatnonzero(ids >= 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(remaining, offsets), pa.array(ids[remaining], pa.int32())
        )

    def _merge_one(self, word: str) -> list[int]:
        """Apply BPE merges to a single word of any length in O(n log n) time."""
        if word in self.specials:
            return [self.specials[word]]
        *inner_bytes, final_byte = word.encode()
        ids = [
            *(self.inner_ids[byte] for byte in inner_bytes),
            self.final_ids[final_byte],
            -1,
        ]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        heap = sorted(
            (self.ranks[pair], pos)
            for pos, pair in enumerate(zip(ids, ids[1:]))
            if pair in self.ranks
        )
        while heap:
            rank, left = heapq.heappop(heap)
            right = next_pos[left]
            if self.ranks.get((ids[left], ids[right])) != rank:
                continue
            ids[left], ids[right] = self.results[rank], -1
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            for first, second in ((prev_pos[left], left), (left, next_pos[left])):
                if (pair := (ids[first], ids[second])) in self.ranks:
                    heapq.heappush(heap, (self.ranks[pair], first))
        return [token_id for token_id in ids if token_id >= 0]

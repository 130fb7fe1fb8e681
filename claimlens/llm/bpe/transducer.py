"""A minimal acyclic finite-state transducer from words to token ids (Mihov and Maurel, 2001).

Each arc consumes a byte and emits the common prefix of the remaining ids of all words passing through it. Pushing
outputs towards the start state lets words that end in the same tokens share suffix states. Arcs are stored as three
Arrow columns and searched in place, so all workers on a machine share one memory-mapped copy.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from claimlens.llm.bpe.arrays import concatenate_list_groups, utf8_bytes

# Sentinel that terminates every word. This byte never occurs in valid UTF-8.
_END_OF_WORD = 0xFF
_ARC_SCHEMA = pa.schema(
    [("key", pa.int64()), ("target", pa.int32()), ("output", pa.list_(pa.int32()))]
)


def compile_lexicon(lexicon: Mapping[str, Sequence[int]]) -> bytes:
    """Compile `lexicon` into a transducer in Arrow IPC format. Arcs are keyed and sorted by state and input byte."""
    states: dict[tuple, int] = {}

    def build_state(
        entries: list[tuple[bytes, tuple]], bytes_consumed: int, ids_emitted: int
    ) -> int:
        arcs = []
        for byte, group in itertools.groupby(
            entries, key=lambda entry: entry[0][bytes_consumed]
        ):
            arc_entries = list(group)
            output = commonprefix([ids[ids_emitted:] for _, ids in arc_entries])
            arcs.append(
                (
                    byte,
                    (
                        0
                        if byte == _END_OF_WORD
                        else build_state(
                            arc_entries, bytes_consumed + 1, ids_emitted + len(output)
                        )
                    ),
                    output,
                )
            )
        return states.setdefault(tuple(arcs), len(states))

    build_state(
        sorted(
            (word.encode() + bytes([_END_OF_WORD]), tuple(ids))
            for word, ids in lexicon.items()
        ),
        0,
        0,
    )
    arcs = [
        (state << 8 | byte, target, output)
        for outgoing_arcs, state in states.items()
        for byte, target, output in outgoing_arcs
    ]
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, _ARC_SCHEMA) as writer:
        writer.write_batch(
            pa.record_batch(
                [[arc[field] for arc in arcs] for field in range(3)], schema=_ARC_SCHEMA
            )
        )
    return sink.getvalue().to_pybytes()


class Transducer:
    """A compiled lexicon, memory-mapped from a local file."""

    def __init__(self, path: str):
        arcs = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self._keys = arcs["key"].to_numpy()
        self._targets = arcs["target"].to_numpy()
        self._outputs = arcs["output"]

    @property
    def states(self) -> int:
        """The number of states. The highest-numbered one is the start state."""
        return (int(self._keys[-1]) >> 8) + 1 if len(self._keys) else 0

    def translate(self, words: pa.StringArray) -> pa.ListArray:
        """Return each word's token ids, or an empty list if it isn't in the lexicon. Vectorized across words."""
        byte_offsets, data = utf8_bytes(words)
        active_indices = np.arange(len(words) if self.states else 0)
        state = np.full(len(active_indices), self.states - 1)
        step = 0
        accepted = np.zeros(len(words), bool)
        visited_arcs = [np.zeros((2, 0), np.int64)]
        while len(active_indices):
            position = byte_offsets[active_indices] + step
            at_end = position == byte_offsets[active_indices + 1]
            key = state << 8 | np.where(
                at_end, _END_OF_WORD, data.take(position, mode="clip")
            )
            arc = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            matched = self._keys[arc] == key
            visited_arcs.append(np.stack([active_indices[matched], arc[matched]]))
            accepted[active_indices[matched & at_end]] = True
            still_active = matched & ~at_end
            active_indices = active_indices[still_active]
            state = self._targets[arc[still_active]].astype(np.int64)
            step = step + 1

        transitions = np.concatenate(visited_arcs, axis=1)
        word_indices, arc = transitions[:, accepted[transitions[0]]]
        order = np.argsort(word_indices, kind="stable")
        offsets = np.searchsorted(word_indices[order], np.arange(len(words) + 1))
        return concatenate_list_groups(self._outputs.take(arc[order]), offsets)

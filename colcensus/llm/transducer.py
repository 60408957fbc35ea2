"""A memory-mappable minimal acyclic transducer from words to token ids (Mihov and Maurel, 2000).

Each arc consumes one byte or the end-of-word marker and emits the ids common to all words reachable
through it. Emitting outputs as early as possible lets equivalent states be merged, so words share
both prefixes and suffixes.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import count, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from colcensus.llm.arrays import RaggedArray, to_numpy

_END_LABEL = 256
_NUM_LABELS = 257


def compile_lexicon(ids_by_word: Mapping[bytes, tuple[int, ...]]) -> pa.RecordBatch:
    """Build the transducer as one row per arc, sorted by ``key`` (state and label). The start state is last."""
    states: dict[tuple, int] = {(): 0}

    def build_state(words: list[bytes], depth: int, num_emitted: int) -> int:
        arcs = []
        for label, group in groupby(
            words, lambda word: word[depth] if depth < len(word) else _END_LABEL
        ):
            arc_words = list(group)
            id_prefix = commonprefix([ids_by_word[word] for word in arc_words])
            arcs.append(
                (
                    label,
                    (
                        0
                        if label == _END_LABEL
                        else build_state(arc_words, depth + 1, len(id_prefix))
                    ),
                    id_prefix[num_emitted:],
                )
            )
        return states.setdefault(tuple(sorted(arcs)), len(states))

    build_state(sorted(ids_by_word), 0, 0)
    arcs = [
        (state * _NUM_LABELS + label, target, ids)
        for state, out_arcs in enumerate(states)
        for label, target, ids in out_arcs
    ]
    arc_type = pa.struct(
        {"key": pa.int64(), "target": pa.int64(), "ids": pa.list_(pa.int32())}
    )
    return pa.RecordBatch.from_struct_array(pa.array(arcs, arc_type))


def transduce(arcs: pa.RecordBatch, words: pa.Array) -> tuple[np.ndarray, RaggedArray]:
    """Return a mask of accepted words and their token ids. Each vectorized step advances all words by one arc."""
    keys = to_numpy(arcs["key"])
    targets = to_numpy(arcs["target"])
    accepted = np.zeros(len(words), bool)
    if not len(keys):
        return accepted, RaggedArray.of_rows([])
    word_bytes = RaggedArray.of_bytes(words)
    labels = np.insert(
        word_bytes.values.astype(np.int16), word_bytes.offsets[1:], _END_LABEL
    )
    paths = RaggedArray(
        np.zeros(len(labels), np.int64), word_bytes.offsets + np.arange(len(words) + 1)
    )

    active = np.arange(len(words))
    states = np.full(len(words), keys[-1] // _NUM_LABELS)
    for depth in count():
        if not len(active):
            break
        positions = paths.offsets[active] + depth
        lookup_keys = states * _NUM_LABELS + labels[positions]
        paths.values[positions] = arc_indices = np.searchsorted(
            keys, lookup_keys
        ) % len(keys)
        has_arc = keys[arc_indices] == lookup_keys
        is_end = labels[positions] == _END_LABEL
        accepted[active[has_arc & is_end]] = True
        active = active[has_arc & ~is_end]
        states = targets[arc_indices[has_arc & ~is_end]]
    outputs = RaggedArray(to_numpy(arcs["ids"].values), to_numpy(arcs["ids"].offsets))
    return accepted, outputs.expand(paths.take(np.flatnonzero(accepted)))

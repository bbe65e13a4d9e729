"""A memory-mappable minimal acyclic finite-state transducer (FST) mapping words to lists of IDs.

IDs are emitted on the earliest arc where they are a common output prefix of all words using that
arc. A state's remaining output then depends only on the suffixes, and states with identical arcs
are deduplicated. Each word's last arc has an end label, so there is a single final state, 0.

The file is an array of little-endian 32-bit integers: the start state and the number of arcs; the
arc keys (state * 257 + label) in ascending order; the target states; the output offsets; and the
outputs.
"""

from collections.abc import Mapping, Sequence
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from branchvoice.llm.batches import offsets, expand_ranges

_END_LABEL = 256
_NUM_LABELS = _END_LABEL + 1
_UINT32_DTYPE = np.dtype("<u4")


def compile_transducer(lexicon: Mapping[bytes, Sequence[int]]) -> bytes:
    """Compile a lexicon to a serialized FST. Recurses one level per byte of the longest word."""
    states: dict[tuple, int] = {(): 0}

    def build_state(words: list[bytes], depth: int, n_emitted: int) -> int:
        arcs = []
        for label, group in groupby(
            words, lambda word: word[depth] if word[depth:] else _END_LABEL
        ):
            arc_words = list(group)
            output_prefix = commonprefix([tuple(lexicon[word]) for word in arc_words])
            target = (
                0
                if label == _END_LABEL
                else build_state(arc_words, depth + 1, len(output_prefix))
            )
            arcs.append((label, target, output_prefix[n_emitted:]))
        return states.setdefault(tuple(sorted(arcs)), len(states))

    start_state = build_state(sorted(lexicon), 0, 0)
    keys = [
        state * _NUM_LABELS + label
        for arcs, state in states.items()
        for label, _, _ in arcs
    ]
    targets = [target for arcs in states for _, target, _ in arcs]
    outputs = [output for arcs in states for _, _, output in arcs]
    output_offsets = offsets([len(output) for output in outputs]).tolist()
    data = [
        start_state,
        len(keys),
        *keys,
        *targets,
        *output_offsets,
        *chain.from_iterable(outputs),
    ]
    return np.array(data, _UINT32_DTYPE).tobytes()


class Transducer:
    """A compiled FST, memory-mapped read-only so that all workers on a host share its pages."""

    def __init__(self, path: str):
        data = np.asarray(np.memmap(path, _UINT32_DTYPE, mode="r"))
        self._start, self.arcs = data[:2].tolist()
        sections = np.split(data[2:], [self.arcs, 2 * self.arcs, 3 * self.arcs + 1])
        self._keys, self._targets, self._bounds, self._outputs = sections

    def look_up(self, words: pa.Array) -> pa.LargeListArray:
        """Return each word's IDs, or null if it is not in the lexicon, in one vectorised traversal."""
        words = words.cast(pa.large_binary())
        word_offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset :][
            : len(words) + 1
        ]
        word_bytes = np.frombuffer(words.buffers()[2] or b"", np.uint8).astype(
            _UINT32_DTYPE
        )
        labels = np.insert(word_bytes, word_offsets[1:], _END_LABEL)

        active_indices = np.arange(len(words) if self.arcs else 0)
        positions = word_offsets[active_indices] + active_indices
        states = np.full(len(active_indices), self._start, _UINT32_DTYPE)
        in_lexicon = np.zeros(len(words), bool)
        emissions_by_step = [np.zeros((2, 0), np.int64)]
        while len(active_indices):
            lookup_keys = states * _NUM_LABELS + labels[positions]
            arcs = np.minimum(np.searchsorted(self._keys, lookup_keys), self.arcs - 1)
            has_arc = self._keys[arcs] == lookup_keys
            states = self._targets[arcs]
            has_output = has_arc & (self._bounds[arcs + 1] > self._bounds[arcs])
            emissions_by_step.append([active_indices[has_output], arcs[has_output]])
            in_lexicon[active_indices[has_arc & (states == 0)]] = True
            is_active = has_arc & (states != 0)
            active_indices = active_indices[is_active]
            positions = positions[is_active] + 1
            states = states[is_active]

        emissions = np.hstack(emissions_by_step)
        emissions = emissions[:, in_lexicon[emissions[0]]]
        word_indices, arcs = emissions[:, np.argsort(emissions[0], kind="stable")]
        output_starts = self._bounds[arcs].astype(np.int64)
        lengths = self._bounds[arcs + 1] - output_starts
        counts = np.bincount(word_indices, lengths, len(words)).astype(np.int64)
        ids = self._outputs[expand_ranges(output_starts, lengths)].astype(np.int32)
        return pa.LargeListArray.from_arrays(
            offsets(counts), ids, mask=pa.array(~in_lexicon)
        )

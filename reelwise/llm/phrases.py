"""Content-defined chunking of text into short phrases, so that identical byte windows are split identically.

Each window has a cut point at its minimizer, the position with the smallest hash among its first few bytes. Phrases
span consecutive cut points. Starting at a window's cut point, the shortest run of phrases that covers ``core`` bytes
depends only on that window. Suffixes of identical windows are therefore adjacent in a phrase-level suffix array, which
is about eight times shorter than a byte-level one. Only the *flanks* remain to be compared: the few bytes before the
cut point and after the core.
"""

from collections.abc import Iterator

import numpy as np

from reelwise.functions.arrays import run_starts
from reelwise.llm.texts import (
    Spans,
    lengths_to_bounds,
    mix64,
    uint64_windows,
    segment_ids,
    concat_ranges,
    sliding_extreme,
    window_fingerprints,
)

_SYMBOL_BITS = 48
_OFFSET_MASK = (1 << 32) - 1


class PhraseParser:
    """Splits text into phrases for windows of ``window`` bytes. A phrase is at most one sixth of a window long."""

    def __init__(self, window: int):
        self._window = window
        self._choices = max(1, window // 6)
        self._gram = min(4, self._choices)
        self.core = max(1, window - 2 * self._choices - self._gram + 2)

    def symbols(self, data: np.ndarray) -> np.ndarray:
        """Return a positive hash for each phrase."""
        window_cuts = self._cuts(data)
        return (
            _phrase_hashes(data, window_cuts[run_starts(window_cuts)])
            & ((1 << _SYMBOL_BITS) - 1)
        ) | 1

    def suffixes(self, data: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
        """Build a record for each cut point with a window inside one of the consecutive passages of ``lengths``.

        Each record holds the phrase index, the core hash, the cut offset, the distance from the start of its first
        window to the cut, the window count, and the flanks packed into 8-byte words.
        """
        window_cuts = self._cuts(data)
        window_starts = concat_ranges(
            lengths_to_bounds(lengths)[:-1], lengths - self._window + 1
        )
        distinct_cuts = window_cuts[run_starts(window_cuts)]
        first_windows = run_starts(window_cuts[window_starts])
        cut_offsets = window_cuts[window_starts[first_windows]]
        phrase_indices = np.searchsorted(distinct_cuts, cut_offsets)
        prefix_sums = lengths_to_bounds(_phrase_hashes(data, distinct_cuts))
        # The sum of the phrase hashes captures where the core ends; hashing its bytes captures their order.
        core_hashes = _hash_spans(
            prefix_sums[np.searchsorted(distinct_cuts, cut_offsets + self.core)]
            - prefix_sums[phrase_indices],
            data,
            cut_offsets,
            self.core,
        )
        padded = np.pad(data, (self._choices - 1, self._window))
        left_flank = _iter_uint64_words(padded, cut_offsets, self._choices - 1)
        right_flank = _iter_uint64_words(
            padded,
            cut_offsets + self._choices - 1 + self.core,
            self._window - self.core,
        )
        return [
            phrase_indices,
            core_hashes,
            cut_offsets,
            cut_offsets - window_starts[first_windows],
            np.diff(first_windows, append=len(window_starts)),
            *left_flank,
            *right_flank,
        ]

    def windows(
        self,
        core_hashes: np.ndarray,
        cut_offsets: np.ndarray,
        n_leading: np.ndarray,
        n_windows: np.ndarray,
        *flanks: np.ndarray
    ):
        """Expand suffix records into windows, returning each window's record index, offset and full content hash."""
        record_indices = segment_ids(lengths_to_bounds(n_windows))
        shifts = -concat_ranges(-n_leading, n_windows)
        n_before = self._choices - 1
        n_after = self._window - self.core
        flank_bytes = np.column_stack([*flanks, core_hashes]).view(np.uint8)
        flank_bytes = flank_bytes[
            :, np.r_[:n_before, -(-n_before // 8) * 8 + np.arange(n_after)]
        ]
        # With the core removed, the rest of a window is a contiguous slice of the flanks.
        starts = record_indices * flank_bytes.shape[1] + n_before - shifts
        return (
            record_indices,
            cut_offsets[record_indices] - shifts,
            _hash_spans(
                mix64(core_hashes[record_indices] + shifts),
                flank_bytes.ravel(),
                starts,
                n_after,
            ),
        )

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Return the cut point of the window at each offset. Hash ties go to the leftmost position."""
        hashes = window_fingerprints(np.pad(data, (0, self._gram - 1)), self._gram)
        packed_keys = np.pad(
            hashes & ~_OFFSET_MASK | np.arange(len(data)),
            (0, self._choices - 1),
            "edge",
        )
        return sliding_extreme(np.minimum, packed_keys, self._choices) & _OFFSET_MASK


def _phrase_hashes(data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    return Spans(
        data, cuts, np.append(cuts[1:], len(data)), np.array([0, len(cuts)])
    ).fingerprints()


def _iter_uint64_words(
    data: np.ndarray, starts: np.ndarray, length: int
) -> Iterator[np.ndarray]:
    """Yield the ``length`` bytes at each start offset as 8-byte words."""
    words = uint64_windows(data)
    for offset in range(0, length, 8):
        word = words[starts + offset]
        yield (
            word if length - offset >= 8 else word & ((1 << 8 * (length - offset)) - 1)
        )


def _hash_spans(
    seeds: np.ndarray, data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    for word in _iter_uint64_words(data, starts, length):
        seeds = mix64(seeds + word)
    return seeds

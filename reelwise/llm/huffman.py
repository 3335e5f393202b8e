"""A canonical, length-limited Huffman code for token ids, with batch encoding and decoding."""

import numpy as np

from reelwise.functions.arrays import run_starts
from reelwise.llm.texts import Texts, lengths_to_bounds, segment_ids, concat_ranges

# A codeword starting at any bit of a byte must fit in a 32-bit read.
MAX_BITS = 25


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most ``max_bits`` using the package-merge algorithm.

    When counts are tied, the earlier symbol gets the longer codeword. A single symbol gets one bit.
    """
    if not 0 < max_bits <= MAX_BITS or len(counts) > 1 << max_bits:
        raise ValueError(
            f"{len(counts)} ids cannot be coded in at most {max_bits} bits, nor any in over {MAX_BITS}"
        )
    order = np.argsort(counts, kind="stable")
    weights, leaves_by_level = counts[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([counts[order], weights[:-1:2] + weights[1::2]])
        merge_order = np.argsort(weights, kind="stable")
        weights = weights[merge_order]
        leaves_by_level.append(merge_order < len(counts))

    lengths = np.zeros(len(counts), np.int64)
    n_selected = 2 * len(counts) - 2
    for is_leaf in reversed(leaves_by_level):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[order[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return np.maximum(lengths, 1)


class CanonicalCode:
    """A canonical Huffman code built from code lengths, with codewords assigned in order of length, then id.

    Sequences are split into blocks of ``block`` ids. Each block's bit offset is stored as a checkpoint, so blocks can
    be decoded independently.
    """

    def __init__(self, token_ids: np.ndarray, lengths: np.ndarray, block: int):
        order = np.lexsort([token_ids, lengths])
        ids = token_ids[order].astype(np.uint32)
        lengths = lengths[order].astype(np.uint8)
        self._longest = int(lengths.max(initial=1))
        self.block = block
        n_slots = 1 << (self._longest - lengths.astype(np.int64))
        self._length_of = np.zeros(int(ids.max(initial=0)) + 1, np.uint8)
        self._word_of = np.zeros(len(self._length_of), np.uint64)
        self._length_of[ids] = lengths
        self._word_of[ids] = lengths_to_bounds(n_slots)[:-1].astype(np.uint64) << (
            64 - self._longest
        )
        # Decoding tables that map the lookahead bits to the id and length of the next codeword.
        self._id_ahead = np.repeat(ids, n_slots)
        self._length_ahead = np.repeat(lengths, n_slots)

    def encode(
        self, ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[Texts, np.ndarray, np.ndarray]:
        """Return each sequence's byte-padded bitstream, all checkpoints, and each sequence's checkpoint bounds."""
        ids = ids.astype(np.intp)
        offsets = lengths_to_bounds(self._length_of[ids])
        n_blocks = -(-np.diff(bounds) // self.block)
        seq_starts = np.repeat(bounds[:-1], n_blocks)
        checkpoints = (
            offsets[seq_starts + self.block * concat_ranges(0 * n_blocks, n_blocks)]
            - offsets[seq_starts]
        )

        byte_bounds = lengths_to_bounds((np.diff(offsets[bounds]) + 7) >> 3)
        bit_positions = offsets[:-1] + np.repeat(
            8 * byte_bounds[:-1] - offsets[bounds[:-1]], np.diff(bounds)
        )
        # Write each codeword into a 64-bit frame aligned to its 32-bit word; the low half spills into the next word.
        starts = run_starts(bit_positions >> 5)
        frames = np.bitwise_or.reduceat(
            self._word_of[ids] >> (bit_positions & 31).view(np.uint64), starts
        )
        buffer = np.zeros(byte_bounds[-1] // 4 + 2, np.uint32)
        buffer[bit_positions[starts] >> 5] = frames >> 32
        buffer[(bit_positions[starts] >> 5) + 1] |= frames.astype(np.uint32)
        data = buffer.astype(">u4").view(np.uint8)[: byte_bounds[-1]]
        return Texts(data, byte_bounds), checkpoints, lengths_to_bounds(n_blocks)

    def decode(
        self, bits: Texts, checkpoints: np.ndarray, n_ids: np.ndarray
    ) -> np.ndarray:
        """Decode whole sequences and return their concatenated ids."""
        n_blocks = -(-n_ids // self.block)
        seq_ids = segment_ids(lengths_to_bounds(n_blocks))
        remaining = n_ids[seq_ids] - self.block * concat_ranges(0 * n_blocks, n_blocks)
        return self.decode_blocks(
            bits.data,
            8 * bits.bounds[seq_ids] + checkpoints,
            np.minimum(remaining, self.block),
        )

    def decode_blocks(
        self, data: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode ``sizes`` ids from each bit offset, vectorized across blocks with one table lookup per id."""
        windows = np.ndarray(
            len(data), ">u4", np.append(data, np.zeros(4, np.uint8)), strides=(1,)
        ).astype(np.uint32)
        order = np.argsort(-sizes, kind="stable")
        offsets = offsets[order]
        out_starts = lengths_to_bounds(sizes)[order]
        ids = np.empty(sizes.sum(), np.uint32)
        for step, n_active in enumerate(
            np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)))
        ):
            cursors = offsets[:n_active]
            lookahead = windows[cursors >> 3] >> (
                32 - self._longest - (cursors & 7)
            ) & ((1 << self._longest) - 1)
            ids[out_starts[:n_active] + step] = self._id_ahead[lookahead]
            cursors += self._length_ahead[lookahead]
        return ids

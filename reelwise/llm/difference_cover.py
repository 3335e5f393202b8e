"""Distributed suffix sorting with the DC3 difference cover algorithm (Kärkkäinen, Sanders and Burkhardt, JACM 2006).

The sample suffixes are those at offsets 1 and 2 modulo 3. Their leading triples are sorted and given lexicographic
names, and the reduced strings of names are sorted recursively. The resulting ranks let any two suffixes be compared in
three steps, which is used to merge in the non-sample suffixes. Every sort is a distributed sample sort, so a task only
holds one bucket at a time.

The input is a DataFrame of blocks ``(key, symbols)``: packed, bounded-length strings of positive integers, implicitly
zero-padded. Suffixes only need to be ordered by their first ``depth`` symbols, and each level of recursion divides
``depth`` by three.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelwise.cluster.scratch import Scratch
from reelwise.cluster.settings import count_chunks
from reelwise.llm.exchange import (
    Records,
    ShuffleRouter,
    bucket_count,
    pack,
    parcels,
    per_key,
    map_rows,
    unpack,
)
from reelwise.llm.texts import mix64

_DIRECT_DEPTH = 8
_SAMPLES_PER_BUCKET = 64
# Each bucket reserves a rank range this many times its expected size, so it can assign ranks without coordination.
_HEADROOM = 8


class SuffixSorter:
    """Sorts the suffixes of blocks shorter than ``stride``, which must be a multiple of 3.

    A suffix's global position is ``key * stride + offset``. Sorts of more than ``wave`` records shuffle a subset of the
    buckets at a time to bound disk usage. ``router`` routes records to the buckets and back to their blocks.
    """

    def __init__(self, scratch: Scratch, router: ShuffleRouter, stride: int, wave: int):
        self._scratch = scratch
        self._route = router
        self._stride = stride
        self._wave = wave

    def visit_in_order(
        self,
        blocks: DataFrame,
        n_symbols: int,
        depth: int,
        select_fn: Callable[..., Records],
        visit_fn: Callable[[Records], pa.RecordBatch],
        weight: int = 1,
    ) -> DataFrame:
        """Call ``visit_fn`` on consecutive ranges of the suffix array and return the parcels it produces.

        ``select_fn`` takes a block's symbols and extra columns, and returns the offsets of the suffixes to sort plus
        any columns to carry along. ``visit_fn`` receives the positions and those columns. ``weight`` is its memory
        cost per suffix, relative to a plain record.
        """
        ranked_df = self._with_sample_ranks(blocks, n_symbols, depth)
        result_dfs = self._merge(
            ranked_df,
            n_symbols,
            select_fn,
            lambda _, columns: visit_fn(columns),
            weight,
        )
        return reduce(DataFrame.union, result_dfs)

    def _with_sample_ranks(
        self, blocks: DataFrame, n_symbols: int, depth: int
    ) -> DataFrame:
        """Add a ``ranks`` column for the sample suffixes, computed by ranking the suffixes of the reduced strings."""
        n_sampled = count_chunks(2 * n_symbols, 3)
        triple_names = self._name(
            blocks.select("key", "symbols"), n_sampled, _sample_offsets, 3
        )
        reduced_df = self._attach(blocks.select("key"), triple_names, "symbols")
        ranks = self._ranks(reduced_df, n_sampled, count_chunks(depth, 3))
        self._scratch.free(reduced_df)
        return self._attach(blocks, ranks, "ranks")

    def _ranks(self, blocks: DataFrame, n_symbols: int, depth: int) -> list[DataFrame]:
        """Return the position and rank of every suffix, as parcels routed to their blocks."""
        if depth <= _DIRECT_DEPTH:
            return self._name(blocks, n_symbols, np.arange, depth)
        router = self._route
        stride = self._stride
        capacity = self._room(n_symbols)

        def assign_ranks(bucket: int, columns: Records) -> pa.RecordBatch:
            positions = columns[0]
            ranks = bucket * capacity + _check_and_shift_ranks(
                np.arange(len(positions)), capacity
            )
            return router.parcels(positions // stride, positions, ranks)

        ranked_df = self._with_sample_ranks(blocks, n_symbols, depth)
        return self._merge(
            ranked_df, n_symbols, lambda string: [np.arange(len(string))], assign_ranks
        )

    def _name(
        self, blocks: DataFrame, n_tuples: int, offsets_fn: Callable, width: int
    ) -> list[DataFrame]:
        """Give the tuples at the given offsets lexicographic names: order-preserving ids shared by equal tuples."""
        router = self._route
        stride = self._stride
        capacity = self._room(n_tuples)

        def get_tuples(key: int, symbols: bytes) -> Records:
            string = unpack(symbols)[0]
            offsets = offsets_fn(len(string))
            return [key * stride + offsets, *_extract_tuples(string, offsets, width)]

        splitters = self._splitters(blocks, n_tuples, get_tuples, width, load=n_tuples)

        def partition_block(key: int, symbols: bytes) -> Records:
            positions, *keys = get_tuples(key, symbols)
            return [_assign_buckets(keys, splitters, positions), positions, *keys]

        def assign_names(bucket: int, records: np.ndarray) -> pa.RecordBatch:
            keys = sort_keys(records[1:])
            order = np.argsort(keys)
            local_ranks = np.cumsum(np.diff(keys[order], prepend=keys[order[0]]) > 0)
            names = bucket * capacity + _check_and_shift_ranks(local_ranks, capacity)
            # A tuple equal to a splitter may span several buckets, so they all derive its name from the splitter.
            n_below, n_equal = _search_splitters(records[1:, order[[0, -1]]], splitters)
            for boundary_rank, splitter in zip(
                local_ranks[[0, -1]][n_equal > 0], n_below[n_equal > 0]
            ):
                names[local_ranks == boundary_rank] = (splitter + 1) * capacity
            positions = records[0][order]
            return router.parcels(positions // stride, positions, names)

        return self._sort(blocks, n_tuples, partition_block, assign_names)

    def _merge(
        self,
        ranked_df: DataFrame,
        n_symbols: int,
        select_fn: Callable,
        visit_fn: Callable,
        weight: int = 1,
    ) -> list[DataFrame]:
        """Sort the selected suffixes using the sample ranks in ``ranked_df``, then free ``ranked_df``."""
        stride = self._stride

        def get_pivot_candidates(
            key: int, symbols: bytes, packed_ranks: bytes
        ) -> Records:
            string = unpack(symbols)[0]
            offsets = np.arange(1, len(string), 3)
            ranks = _scatter_ranks(packed_ranks, len(string))
            return [
                key * stride + offsets,
                ranks[offsets],
                string[offsets],
                ranks[offsets + 1],
            ]

        # Splitters are suffixes at offset 1 modulo 3. Sample suffixes compare by rank, others by (symbol, next rank).
        strings_df = ranked_df.select("key", "symbols", "ranks")
        splitters = self._splitters(
            strings_df, n_symbols // 3, get_pivot_candidates, 3, load=weight * n_symbols
        )
        by_rank = splitters[:1]
        by_symbol = splitters[1:, np.lexsort(splitters[:0:-1])]

        def partition_block(key: int, symbols: bytes, *extra_columns: bytes) -> Records:
            string = unpack(symbols)[0]
            ranks = _scatter_ranks(extra_columns[-1], len(string))
            offsets, *passthrough = select_fn(string, *extra_columns[:-1])
            positions = key * stride + offsets
            residue = offsets.astype(np.uint32) % 3
            symbol1, symbol2 = _extract_tuples(string, offsets, 2)
            rank1 = ranks[offsets + (residue == 0)]
            rank2 = ranks[offsets + 2 - (residue == 1)]
            mod0 = np.flatnonzero(residue == 0)
            sample = np.flatnonzero(residue)
            buckets = np.empty(len(offsets), np.int64)
            buckets[sample] = _assign_buckets(
                [rank1[sample]], by_rank, positions[sample]
            )
            buckets[mod0] = _assign_buckets(
                [symbol1[mod0], rank1[mod0]], by_symbol, positions[mod0]
            )
            return [buckets, positions, symbol1, symbol2, rank1, rank2, *passthrough]

        def merge_bucket(bucket: int, records: np.ndarray) -> pa.RecordBatch:
            order = _merge_suffix_order(*records[:5])
            return visit_fn(
                bucket, [column[order] for column in (records[0], *records[5:])]
            )

        merged_dfs = self._sort(ranked_df, n_symbols, partition_block, merge_bucket)
        self._scratch.free(ranked_df)
        return merged_dfs

    def _room(self, n_records: int) -> int:
        return _HEADROOM * (
            count_chunks(n_records, bucket_count(self._scratch.spark, n_records))
            + _SAMPLES_PER_BUCKET
        )

    def _splitters(
        self, blocks: DataFrame, n_keys: int, key_fn: Callable, width: int, load: int
    ) -> np.ndarray:
        """Sample bucket boundaries for ``load`` records from the ``n_keys`` positions and keys ``key_fn`` returns."""
        n_buckets = bucket_count(self._scratch.spark, load)
        sample_interval = count_chunks(n_keys, n_buckets * _SAMPLES_PER_BUCKET)

        def sample_keys(*block: object) -> pa.RecordBatch:
            positions, *columns = key_fn(*block)
            sampled = np.flatnonzero(
                mix64(positions).view(np.uint64) <= (2**64 - 1) // sample_interval
            )
            return parcels(
                np.zeros_like(sampled), *(column[sampled] for column in columns)
            )

        payloads = (
            map_rows(blocks, sample_keys).toArrow()["payload"].to_pylist()
            if n_buckets > 1
            else []
        )
        if not payloads:
            return np.zeros((width, 0), np.int64)
        sampled = unpack(*payloads)
        return sampled[
            :,
            np.lexsort(sampled[::-1])[
                np.arange(1, n_buckets) * sampled.shape[1] // n_buckets
            ],
        ]

    def _sort(
        self, blocks: DataFrame, n_records: int, partition_fn: Callable, step: Callable
    ) -> list[DataFrame]:
        """Shuffle records to the buckets ``partition_fn`` assigns, apply ``step`` per bucket and store the results."""
        router = self._route
        n_waves = count_chunks(n_records, self._wave)

        def run_wave(index: int) -> DataFrame:
            def route_block(*block: object) -> pa.RecordBatch:
                columns = partition_fn(*block)
                rows = (
                    np.flatnonzero(columns[0].astype(np.uint32) % n_waves == index)
                    if n_waves > 1
                    else slice(None)
                )
                return router.parcels(*(column[rows] for column in columns))

            return self._scratch.store(
                per_key(router.relayed(map_rows(blocks, route_block)), step)
            )

        return [run_wave(index) for index in range(n_waves)]

    def _attach(
        self, blocks: DataFrame, results: list[DataFrame], column: str
    ) -> DataFrame:
        """Join ``results`` onto the blocks as ``column`` in position order, store the output and free ``results``."""

        def append_values(block: pa.Table, received: pa.Table) -> pa.Table:
            positions, values = unpack(*received["payload"].to_pylist())
            offsets = positions - positions.min()
            by_offset = np.zeros(offsets.max() + 1, np.int64)
            by_offset[offsets] = values
            # Only sample positions have names, and the reduced string puts offsets 1 modulo 3 before offsets 2.
            string = (
                np.concatenate([by_offset[0::3], by_offset[1::3]])
                if column == "symbols"
                else by_offset
            )
            return block.append_column(column, pa.array([pack(string)]))

        cogrouped = blocks.groupBy("key").cogroup(
            self._route.relayed(reduce(DataFrame.union, results)).groupBy("key")
        )
        joined = self._scratch.store(
            cogrouped.applyInArrow(
                append_values, f"{blocks.schema.toDDL()}, {column} binary"
            )
        )
        self._scratch.free(*results)
        return joined


def _sample_offsets(length: int) -> np.ndarray:
    """Return offsets 1 modulo 3, then offsets 2 modulo 3. The first group's last triple extends past the string."""
    return np.concatenate([np.arange(1, length + 1, 3), np.arange(2, length, 3)])


def _extract_tuples(
    string: np.ndarray, offsets: np.ndarray, width: int
) -> list[np.ndarray]:
    padded = np.append(string, np.zeros(width, np.int64))
    return [padded[shift:][offsets] for shift in range(width)]


def _scatter_ranks(packed_ranks: bytes, length: int) -> np.ndarray:
    """Unpack the sample ranks into an array indexed by offset."""
    ranks = np.zeros(length + 2, np.int64)
    ranks[_sample_offsets(length)] = unpack(packed_ranks)[0]
    return ranks


def _check_and_shift_ranks(sorted_ranks: np.ndarray, capacity: int) -> np.ndarray:
    if sorted_ranks[-1] + 1 >= capacity:
        raise OverflowError(
            "a bucket holds far more suffixes than its splitters promised"
        )
    return sorted_ranks + 1


def sort_keys(columns: Records) -> np.ndarray:
    """Encode each record as a single integer sort key that preserves the lexicographic order of its columns."""
    keys = np.zeros(len(columns[0]), np.int64)
    key_range = 1
    for column in columns if len(keys) else []:
        column = column - column.min()
        radix = int(column.max()) + 1
        if key_range * radix >= 2**63:
            keys, key_range = np.unique(keys, return_inverse=True)[1], len(keys)
        if key_range * radix >= 2**63:
            column = np.unique(column, return_inverse=True)[1]
            radix = len(keys)
        keys = keys * radix + column
        key_range = key_range * radix
    return keys


def _search_splitters(
    keys: Records, splitters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of splitters less than each key and the number equal to it."""
    n_below = np.searchsorted(splitters[0], keys[0])
    n_equal = np.zeros(len(keys[0]), np.int64)
    tied = np.flatnonzero(np.append(splitters[0], -1)[n_below] == keys[0])
    tie_starts = np.searchsorted(splitters[0], splitters[0])
    for column, splitter in zip(keys[1:], splitters[1:]):
        # Complex numbers sort lexicographically, giving a composite key of (first tied splitter, next column).
        composite = tie_starts + 1j * splitter
        probes = n_below[tied] + 1j * column[tied]
        n_below[tied] = indices = np.searchsorted(composite, probes)
        tied = tied[np.append(composite, -1)[indices] == probes]
        tie_starts = np.searchsorted(composite, composite)
    n_equal[tied] = np.bincount(tie_starts)[n_below[tied]]
    return n_below, n_equal


def _assign_buckets(
    keys: Records, splitters: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return each key's bucket. A hot key matches several splitters and is salted across their buckets."""
    buckets, n_equal = _search_splitters(keys, splitters)
    tied = np.flatnonzero(n_equal)
    buckets[tied] += mix64(positions[tied] + 1) % (n_equal[tied] + 1)
    return buckets


def _merge_suffix_order(
    positions: np.ndarray,
    symbol1: np.ndarray,
    symbol2: np.ndarray,
    rank1: np.ndarray,
    rank2: np.ndarray,
) -> np.ndarray:
    """Return the sort order of suffixes from their first two symbols and the ranks of their first two sample offsets."""
    residue = positions % 3
    mod0, mod1, mod2 = (np.flatnonzero(residue == value) for value in range(3))
    sample = np.concatenate([mod1, mod2])
    n_mod0 = len(mod0)

    keys = sort_keys(
        [
            symbol1[np.concatenate([mod0, mod1])],
            np.concatenate([rank1[mod0], rank2[mod1]]),
        ]
    )
    order = np.argsort(keys[:n_mod0])
    mod0 = mod0[order]
    n_before = np.searchsorted(np.sort(keys[n_mod0:]), keys[order])
    mod02 = np.concatenate([mod0, mod2])
    keys = sort_keys([symbol1[mod02], symbol2[mod02], rank2[mod02]])
    n_before += np.searchsorted(np.sort(keys[n_mod0:]), keys[:n_mod0])
    return np.insert(
        sample[np.argsort(rank1[sample])], np.maximum.accumulate(n_before), mod0
    )

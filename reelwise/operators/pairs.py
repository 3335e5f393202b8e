"""Pairwise sums over the groups that two items have in common, such as the users who rated two movies.

This is the sparse matrix product of a group-by-item table with itself. A self-join would produce a row for
every item pair in every group. Instead, items are hashed into blocks and groups into shards, and each task
multiplies two blocks of one shard in memory. It returns one row per item pair, however many groups contain
the pair. This also handles skew: a popular item is spread across shards and a large group across blocks.

If all pairs of two blocks fit in a task, it keeps running totals and reads its shard one slice at a time. Memory
usage then depends only on the number of items, not on the number of groups.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.cluster.joins import Lookup
from reelwise.cluster.memory import release_memory
from reelwise.cluster.settings import core_count, count_chunks, max_rows_per_task
from reelwise.cluster.tiles import (
    STREAMING_BUNDLE_SIZE,
    Columns,
    aligned_bucket,
    bucket,
    bundle_rows,
    explode_range,
    map_tiles,
    iter_sorted_groups,
    unbundle_in_chunks,
)
from reelwise.functions.arrays import locate, run_starts

# Trade-off: each entry is shuffled once per block, but more blocks leave fewer partial sums to aggregate.
_MIN_BLOCKS = 4
_LEAST_SHARD = 50_000
_PRODUCTS_PER_TILE = 200_000_000
_PRODUCTS_PER_CHUNK = 1 << 15
_ENTRIES_PER_CHUNK = 1 << 16
_ENTRIES_PER_SLICE = 1 << 18

# A group's contribution to each sum of a pair, given its values x for item_a and y for item_b.
_TERMS = {
    "xy": lambda x, y: x * y,
    "xx": lambda x, y: x * x,
    "yy": lambda x, y: y * y,
    "n_x": lambda x, y: x != 0,
    "n_y": lambda x, y: y != 0,
}
_MIRRORED = {"xx": "yy", "yy": "xx", "n_x": "n_y", "n_y": "n_x"}
# These count groups within a single shard, so they fit in 32 bits.
_COUNTS = {"n_common", "n_x", "n_y"}

_KeyedSums = tuple[np.ndarray, Columns]


def compute_pair_sums(
    entries: DataFrame,
    group: str,
    item: str,
    value: str | None = None,
    count_nonzero: bool = False,
    anchors: Lookup | None = None,
    size: Sequence[int] | None = None,
    n_products: int = 0,
) -> DataFrame:
    """Return ``(item_a, item_b, n_common)`` for every pair ``item_a < item_b`` that shares a group.

    A ``value`` column (x for ``item_a``, y for ``item_b``) adds the sums ``xy``, ``xx`` and ``yy``, plus ``n_x`` and
    ``n_y`` if ``count_nonzero`` is set. Given ``anchors`` (distinct items with ``is_anchor`` true), only pairs with
    at least one anchor are computed. ``entries`` must have one row per group and item, without nulls. Unless
    ``size`` provides upper bounds on its item and row counts, it is scanned twice and should be materialized.
    The optional ``n_products``, the sum of squared group sizes, prevents large groups from causing straggler tasks.
    """
    terms = (
        []
        if value is None
        else ["xy", "xx", "yy", *(["n_x", "n_y"] if count_nonzero else [])]
    )
    n_items, n_entries = (
        size
        or entries.groupBy(item)
        .count()
        .selectExpr("count(*)", "coalesce(sum(count), 0)")
        .first()
    )
    max_rows = max_rows_per_task(entries.sparkSession)
    n_blocks = max(_MIN_BLOCKS, count_chunks(_MIN_BLOCKS * n_items, max_rows))
    shards_to_fill_cores = count_chunks(
        core_count(entries.sparkSession), n_blocks * (n_blocks + 1) // 2
    )
    n_shards = max(
        count_chunks(2 * n_entries, n_blocks * max_rows),
        count_chunks(n_products, n_blocks**2 * _PRODUCTS_PER_TILE),
        min(shards_to_fill_cores, count_chunks(n_entries, _LEAST_SHARD)),
    )
    totals_fit = count_chunks(n_items, n_blocks) ** 2 <= max_rows
    n_slices = (
        count_chunks(2 * n_entries, n_blocks * n_shards * _ENTRIES_PER_SLICE)
        if totals_fit
        else 1
    )

    columns = [
        f"{group} AS group_id",
        f"{item} AS item",
        *([f"{value} AS value"] if terms else []),
    ]
    if anchors is None:
        df = entries.selectExpr(*columns)
    else:
        df = anchors.join(entries, item, "left").selectExpr(
            *columns, "is_anchor IS NOT NULL AS is_anchor"
        )
    tiled, n_tiles = _replicate_to_tiles(df, n_blocks, n_shards, n_slices)

    item_type = entries.schema[item].dataType.simpleString()
    fields = [
        f"item_a {item_type}",
        f"item_b {item_type}",
        "n_common bigint",
        *(f"{name} double" for name in terms),
    ]
    if n_slices == 1:
        sums = map_tiles(
            partial(_multiply_tile, terms=terms),
            ", ".join(fields),
            n_tiles,
            bundles=tiled.drop("slice"),
        )
    else:
        sums = map_tiles(
            partial(_multiply_slices, terms=terms),
            ", ".join(fields),
            n_tiles,
            "slice",
            bundles=tiled,
        )
    if n_shards == 1:
        return sums
    return sums.groupBy("item_a", "item_b").agg(
        *(F.sum(name).alias(name) for name in ["n_common", *terms])
    )


def _replicate_to_tiles(
    df: DataFrame, n_blocks: int, n_shards: int, n_slices: int
) -> tuple[DataFrame, int]:
    """Replicate each entry to every tile of its shard that involves its block.

    ``side`` is -1 for the lower block, 1 for the higher and 0 in diagonal tiles, which pair a block with itself.
    Diagonal tiles take half as much work and are numbered last.
    """
    part = aligned_bucket(
        df.sparkSession, "group_id", n_shards * n_slices
    ) * n_blocks + bucket("item", n_blocks)
    bundles = bundle_rows(df.withColumn("part", part), "part", STREAMING_BUNDLE_SIZE)
    sharded = bundles.selectExpr(
        "*",
        f"int(part DIV {n_blocks * n_slices}) AS shard",
        f"part % {n_blocks} AS own",
    )
    n_off_diagonal = n_blocks * (n_blocks - 1) // 2
    off_diagonal_index = "shiftright(greatest(own, other) * (greatest(own, other) - 1), 1) + least(own, other)"
    tiled = sharded.withColumn("other", explode_range(n_blocks)).selectExpr(
        *df.columns,
        "tinyint(sign(own - other)) AS side",
        f"int(part DIV {n_blocks}) AS slice",
        f"IF(own = other, {n_off_diagonal} + own, {off_diagonal_index}) * {n_shards} + shard AS tile",
    )
    return tiled, (n_off_diagonal + n_blocks) * n_shards


def _multiply_tile(bundles: pa.Table, terms: list[str]) -> Iterator[Columns]:
    """Yield a tile's pair sums, holding only a few compact values per entry and one bounded chunk in memory."""
    ids = pc.unique(pc.list_flatten(bundles["item"])).sort()
    is_diagonal = bundles["side"][0].as_py() == 0
    key, value = _encode_entries(bundles, ids)
    del bundles
    release_memory()
    entries = _SortedEntries(key, value, len(ids), is_diagonal)
    del key, value

    def sum_chunk(
        min_item: int, left_idx: np.ndarray, lengths: np.ndarray, right_idx: np.ndarray
    ) -> _KeyedSums:
        row_offsets = (entries.item[left_idx].astype(np.int64) - min_item) * len(ids)
        pair_key = np.repeat(row_offsets, lengths) + entries.item.take(right_idx)
        return _sum_by_key(
            pair_key,
            {"n_common": None} | entries.terms(terms, left_idx, lengths, right_idx),
        )

    for left_idx in entries.by_items():
        min_item = int(entries.item[left_idx[0]])
        keys, sums = reduce(
            _merge_sums,
            (sum_chunk(min_item, *chunk) for chunk in entries.chunks(left_idx)),
        )
        yield _build_ordered_pairs(
            ids, *np.divmod(keys + min_item * len(ids), len(ids)), sums
        )


def _multiply_slices(
    bundles: Iterable[pa.RecordBatch], terms: list[str]
) -> Iterator[Columns]:
    """Yield a tile's pair sums from bundles sorted by ``slice``. A group must not span multiple slices."""
    accumulator = None
    for slice_bundles in iter_sorted_groups(bundles, "slice"):
        accumulator = accumulator or _TileAccumulator(
            slice_bundles["item"].type.value_type, terms
        )
        accumulator.add(slice_bundles)
        del slice_bundles
        release_memory()
    yield from accumulator.sums()


def _build_ordered_pairs(
    ids: pa.Array, a: np.ndarray, b: np.ndarray, sums: Columns
) -> Columns:
    """Build output rows with ``item_a < item_b`` from ``sums`` and indices ``a`` and ``b`` into the sorted ``ids``."""
    ordered = {
        name: np.where(a < b, total, sums[_MIRRORED.get(name, name)])
        for name, total in sums.items()
    }
    return {
        "item_a": ids.take(np.minimum(a, b)),
        "item_b": ids.take(np.maximum(a, b)),
        **ordered,
    }


class _TileAccumulator:
    """A tile's running sums, with a row per item of the lower block and a column per item of the higher."""

    def __init__(self, item_type: pa.DataType, terms: list[str]):
        self._rows = self._columns = pa.array([], item_type)
        self._terms = terms
        self._sums = {
            name: np.zeros((0, 0), np.int32 if name in _COUNTS else float)
            for name in ["n_common", *terms]
        }

    def add(self, bundles: pa.Table) -> None:
        """Accumulate the products from ``bundles``, which must contain only complete groups."""
        ids = pc.unique(pc.list_flatten(bundles["item"])).sort()
        self._make_room(bundles)
        row, column = (
            locate(axis_ids, ids) for axis_ids in (self._rows, self._columns)
        )
        entries = _SortedEntries(
            *_encode_entries(bundles, ids), len(ids), bundles["side"][0].as_py() == 0
        )
        column = column.take(entries.item)
        for left_idx, lengths, right_idx in chain.from_iterable(
            map(entries.chunks, entries.by_items())
        ):
            cell = np.repeat(
                row.take(entries.item[left_idx]) * len(self._columns), lengths
            ) + column.take(right_idx)
            for name, term in (
                {"n_common": 1}
                | entries.terms(self._terms, left_idx, lengths, right_idx)
            ).items():
                np.add.at(
                    self._sums[name].reshape(-1),
                    cell,
                    np.asarray(term, self._sums[name].dtype),
                )

    def sums(self) -> Iterator[Columns]:
        """Yield the sums of all pairs that share a group, in chunks."""
        ids = pc.unique(pa.concat_arrays([self._rows, self._columns])).sort()
        a = locate(ids, self._rows)
        b = locate(ids, self._columns)
        counts = self._sums["n_common"].reshape(-1)
        for chunk in _iter_chunk_slices(len(counts)):
            cell = chunk.start + np.flatnonzero(counts[chunk])
            row, column = np.divmod(cell, len(b))
            sums = {
                name: self._sums[name].take(cell).astype(np.float64)
                for name in self._terms
            }
            yield _build_ordered_pairs(
                ids,
                a[row],
                b[column],
                {"n_common": counts[cell].astype(np.int64), **sums},
            )

    def _make_room(self, bundles: pa.Table) -> None:
        side = bundles["side"].to_numpy()
        self._rows = _append_new_ids(self._rows, bundles["item"].filter(side <= 0))
        self._columns = _append_new_ids(
            self._columns, bundles["item"].filter(side >= 0)
        )
        shape = len(self._rows), len(self._columns)
        for name, total in self._sums.items():
            if total.shape != shape:
                self._sums[name] = np.zeros(shape, total.dtype)
                self._sums[name][: total.shape[0], : total.shape[1]] = total
                del total
                release_memory()


def _append_new_ids(existing_ids: pa.Array, id_lists: pa.ChunkedArray) -> pa.Array:
    """Return ``existing_ids`` followed by the distinct new ids in ``id_lists``."""
    ids = pc.unique(pc.list_flatten(id_lists))
    return pa.concat_arrays(
        [existing_ids, ids.filter(pc.invert(pc.is_in(ids, existing_ids)))]
    )


def _encode_entries(
    bundles: pa.Table, ids: pa.Array
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return each entry's sort key, ``section * len(ids) + item``, and its value.

    Each group has four sections: anchors and non-anchors in the lower block, then the same for the higher block.
    """
    groups = pc.list_flatten(bundles["group_id"])
    group_ids, item_ids = (
        np.asarray(sorted_ids) for sorted_ids in (pc.unique(groups).sort(), ids)
    )
    key = np.empty(
        len(groups), np.uint32 if 4 * len(group_ids) * len(ids) < 2**32 else np.int64
    )
    value = np.empty(len(key)) if "value" in bundles.column_names else None
    offset = 0
    for chunk in unbundle_in_chunks(bundles):
        out_slice = slice(offset, offset + len(chunk))
        offset = offset + len(chunk)
        non_anchor = (
            ~chunk["is_anchor"].to_numpy() if "is_anchor" in chunk.column_names else 0
        )
        section = (
            4 * _places(group_ids, chunk["group_id"])
            + 2 * (chunk["side"].to_numpy() > 0)
            + non_anchor
        )
        key[out_slice] = section * len(ids) + _places(item_ids, chunk["item"])
        if value is not None:
            value[out_slice] = chunk["value"].to_numpy()
    return key, value


def _places(sorted_ids: np.ndarray, lookup_ids: pa.ChunkedArray) -> np.ndarray:
    encoded = lookup_ids.combine_chunks().dictionary_encode()
    return sorted_ids.searchsorted(np.asarray(encoded.dictionary)).take(
        encoded.indices.to_numpy()
    )


def _iter_chunk_slices(length: int) -> Iterator[slice]:
    return (
        slice(start, min(start + _ENTRIES_PER_CHUNK, length))
        for start in range(0, length, _ENTRIES_PER_CHUNK)
    )


class _SortedEntries:
    """A tile's entries sorted by :func:`_encode_entries` key, so each entry's matches form a contiguous index range.

    A *run* is a group's entries in one block, anchors first. An entry in the lower block (left) matches its group's
    run in the higher block (right). In a diagonal tile, it matches the rest of its own run. Non-anchors only match
    anchors.
    """

    def __init__(
        self, key: np.ndarray, value: np.ndarray | None, n_items: int, is_diagonal: bool
    ):
        self._value = value
        if value is not None:
            value[:] = value[np.argsort(key)]
        key.sort()
        self.item = np.empty(len(key), np.min_scalar_type(n_items))
        self._section = key
        self._n_items = n_items
        self._is_lone = is_diagonal
        self._bounds = np.zeros(int(key[-1]) // n_items + 5, np.int32)
        for chunk in _iter_chunk_slices(len(key)):
            self._section[chunk], self.item[chunk] = np.divmod(key[chunk], n_items)
            first_section = int(self._section[chunk.start])
            sizes = np.bincount(self._section[chunk] - first_section)
            self._bounds[first_section + 1 : first_section + 1 + len(sizes)] += sizes
        np.cumsum(self._bounds, out=self._bounds)

    def by_items(self) -> Iterator[np.ndarray]:
        """Iterate over the indices of entries that have matches, in batches that never split an item."""
        left_idx, n_left = np.empty(len(self.item), np.int64), 0
        pair_counts = np.zeros(self._n_items, np.int64)
        for chunk in _iter_chunk_slices(len(left_idx)):
            indices = np.arange(chunk.start, chunk.stop)
            lengths = self._partners(indices)[1]
            indices = indices[lengths > 0]
            lengths = lengths[lengths > 0]
            item = self.item[indices].astype(np.int64)
            np.add.at(pair_counts, item, lengths)
            left_idx[n_left : n_left + len(indices)] = item * len(self.item) + indices
            n_left += len(indices)
        left_idx, matched = left_idx[:n_left], np.flatnonzero(pair_counts)
        left_idx.sort()
        first_items = matched[
            run_starts(
                (np.cumsum(pair_counts) - pair_counts)[matched] // _PRODUCTS_PER_CHUNK
            )
        ]
        batch_starts = left_idx.searchsorted(first_items * len(self.item))
        left_idx %= len(self.item)
        return (
            left_idx[start:stop] for start, stop in pairwise([*batch_starts, n_left])
        )

    def chunks(self, left_idx: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ``(left indices, match counts, right indices)`` in chunks with a bounded number of products."""
        for chunk in _iter_chunk_slices(len(left_idx)):
            match_starts, lengths = self._partners(left_idx[chunk])
            offsets = np.cumsum(lengths) - lengths
            for start, stop in pairwise(
                [*run_starts(offsets // (2 * _PRODUCTS_PER_CHUNK)), len(offsets)]
            ):
                right_idx = np.repeat(
                    match_starts[start:stop] - offsets[start:stop], lengths[start:stop]
                )
                right_idx += np.arange(offsets[start], offsets[start] + len(right_idx))
                yield left_idx[chunk][start:stop], lengths[start:stop], right_idx

    def terms(
        self,
        names: list[str],
        left_idx: np.ndarray,
        lengths: np.ndarray,
        right_idx: np.ndarray,
    ) -> Columns:
        """Evaluate the terms in ``names`` for each entry pair in a chunk from :meth:`chunks`."""
        x, y = (
            (np.repeat(self._value[left_idx], lengths), self._value.take(right_idx))
            if names
            else (None, None)
        )
        return {name: _TERMS[name](x, y) for name in names}

    def _partners(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of the match range for each of ``indices``. A length <= 0 means no matches."""
        section = self._section[indices].astype(np.int64)
        non_anchor = section & 1
        if self._is_lone:
            return indices + 1, self._bounds[section + 2 - 2 * non_anchor] - (
                indices + 1
            )
        higher_run = (section | 3) - 1
        start = self._bounds[higher_run].astype(np.int64)
        return start, (self._bounds[higher_run + 2 - non_anchor] - start) * (
            section < higher_run
        )


def _merge_sums(first: _KeyedSums, second: _KeyedSums) -> _KeyedSums:
    terms = {
        name: np.append(total, second[1][name]) for name, total in first[1].items()
    }
    keys, sums = _sum_by_key(np.append(first[0], second[0]), terms)
    return keys, {**sums, "n_common": sums["n_common"].astype(np.int64)}


def _sum_by_key(key: np.ndarray, terms: dict[str, np.ndarray | None]) -> _KeyedSums:
    """Return the distinct keys and each term's sum per key. A None term counts rows. Only sparse keys need a sort."""
    if key.max() > 8 * len(key):
        keys, inverse = np.unique(key, return_inverse=True)
        return keys, {name: np.bincount(inverse, term) for name, term in terms.items()}
    sums = {name: np.bincount(key, term) for name, term in terms.items()}
    keys = np.flatnonzero(sums["n_common"])
    return keys, {name: total[keys] for name, total in sums.items()}

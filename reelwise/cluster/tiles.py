"""Apply NumPy functions to tiles: bounded-size partitions of one or more co-partitioned tables."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import reelwise
from reelwise.cluster.memory import release_memory
from reelwise.cluster.settings import shuffle_partitions
from reelwise.functions.arrays import run_starts

# Serialize functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(reelwise)

Columns = Mapping[str, np.ndarray | pa.Array]
Rows = pa.Table | Iterable[pa.RecordBatch]

_BATCH_ROWS = 1 << 15
_BUNDLE_ROWS = 1 << 18
# Spark puts thousands of bundles in each Arrow batch, so bundles must be small to keep a batch to a few megabytes.
STREAMING_BUNDLE_SIZE = 48


def bucket(key: str | Sequence[str], n_buckets: int) -> Column:
    """Return the 0-based hash bucket of one or more columns, independent of Spark's shuffle hash."""
    columns = key if isinstance(key, str) else ", ".join(key)
    return F.expr(f"int(pmod(xxhash64({columns}), {n_buckets}))")


def aligned_bucket(spark: SparkSession, key: str, n_buckets: int) -> Column:
    """Return a hash bucket that is as uniform as :func:`bucket` but aligned with Spark's hash partitioning.

    If a table was written after a shuffle on ``key``, each of its files maps to a few buckets. Repartitioning it then
    shuffles a few large blocks per task rather than a tiny one for every bucket.
    """
    n_partitions = shuffle_partitions(spark)
    position = f"pmod(hash({key}), {n_partitions}) * {n_buckets}L + pmod(xxhash64({key}), {n_buckets})"
    return F.expr(f"int(({position}) DIV {n_partitions})")


def explode_range(count: int) -> Column:
    """Explode each row into one row per integer from 0 to ``count`` - 1."""
    return F.expr(f"explode(sequence(0, {count - 1}))")


@dataclass(frozen=True)
class TileGrid:
    """A user-by-movie partitioning grid that hashes the ``person`` columns into shards and movies into blocks."""

    person: Sequence[str]
    n_shards: int
    n_blocks: int

    @property
    def n_tiles(self) -> int:
        """The number of tiles, one per (shard, block) pair."""
        return self.n_shards * self.n_blocks

    def by_person(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every tile in its ``person`` shard."""
        return self._place(
            df, bucket(self.person, self.n_shards), explode_range(self.n_blocks)
        )

    def by_movie(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every tile in its ``movie_id`` block."""
        return self._place(
            df, explode_range(self.n_shards), bucket("movie_id", self.n_blocks)
        )

    def bundles_by_movie(self, df: DataFrame, movie_col: str) -> DataFrame:
        """Like :meth:`by_movie`, but pack a large table by ``block`` with :func:`bundle_rows` for streaming."""
        bundles = bundle_rows(
            df.withColumn("block", bucket(movie_col, self.n_blocks)),
            "block",
            STREAMING_BUNDLE_SIZE,
        )
        return self._place(bundles, explode_range(self.n_shards), F.col("block"))

    def by_both(self, df: DataFrame) -> DataFrame:
        """Assign each row to the single tile for its ``person`` shard and ``movie_id`` block."""
        return self._place(
            df, bucket(self.person, self.n_shards), bucket("movie_id", self.n_blocks)
        )

    def _place(self, df: DataFrame, shard: Column, block: Column) -> DataFrame:
        assigned = df.select("*", shard.alias("_shard"), block.alias("_block"))
        return assigned.selectExpr(
            *df.columns, f"_shard * {self.n_blocks} + _block AS tile"
        )


def map_tiles(
    step: Callable[..., Iterable[Columns]],
    schema: str,
    n_tiles: int,
    stream_by: str | None = None,
    **inputs: DataFrame,
) -> DataFrame:
    """Call ``step`` once per tile, each in its own task, and return the rows it yields.

    Every input must have an int ``tile`` column with values below ``n_tiles``. ``step`` receives each input's rows
    for one tile as an Arrow table, passed by keyword under the input's name. It holds the only reference to these
    tables, so it can free them early. Its output is streamed and may be far larger than the tile.

    ``stream_by`` names a non-null column present in only one input. That input is never fully loaded into memory:
    ``step`` receives an iterator over its batches, sorted by that column.
    """
    columns = {
        name: [c for c in df.columns if c != "tile"] for name, df in inputs.items()
    }
    streamed_input = next(
        (name for name, input_columns in columns.items() if stream_by in input_columns),
        None,
    )

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        incoming = (_split_by_source(batch, columns) for batch in batches)
        buffered = []
        for parts in incoming:
            buffered.append(parts)
            if streamed_input and len(parts[streamed_input]):
                break

        def read_input(name: str) -> pa.Table | Iterator[pa.RecordBatch]:
            input_batches = [parts.pop(name) for parts in buffered]
            if name == streamed_input:
                return filter(
                    len, chain(iter(input_batches), (parts[name] for parts in incoming))
                )
            return pa.Table.from_batches(input_batches)

        if buffered:
            outputs = step(**{name: read_input(name) for name in columns})
            yield from _coalesce_batches(
                (pa.record_batch(dict(output)) for output in outputs), _BATCH_ROWS
            )
            # Drain the iterator: Spark only reuses a worker that has consumed all its input.
            for _ in batches:
                pass
            release_memory()

    tiles = (
        _union_tagged(list(inputs.values()))
        .repartitionById(n_tiles, "tile")
        .drop("tile")
    )
    # Rows from non-streamed inputs are null in the stream_by column, so they sort first.
    return (tiles.sortWithinPartitions(stream_by) if stream_by else tiles).mapInArrow(
        process_tile, schema
    )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.Table]:
    """Yield one table per ``key`` value, without the key column. The batches must be sorted by ``key``."""
    slices = (
        batch[low:high]
        for batch in batches
        for low, high in pairwise([*run_starts(batch[key].to_numpy()), len(batch)])
    )
    for _, group in groupby(slices, lambda batch: batch[key][0].as_py()):
        yield pa.Table.from_batches(group).drop_columns(key)


def _union_tagged(dfs: list[DataFrame]) -> DataFrame:
    if len(dfs) == 1:
        return dfs[0]
    tagged = [
        df.withColumn("_input", F.lit(source_id)) for source_id, df in enumerate(dfs)
    ]
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )
    # Spark takes quadratic time to convert consecutive null arrays to Arrow, so replace them with empty arrays.
    array_columns = [
        name for name, dtype in unioned.dtypes if dtype.startswith("array")
    ]
    return unioned.withColumns(
        {name: F.expr(f"coalesce({name}, array())") for name in array_columns}
    )


def _split_by_source(
    batch: pa.RecordBatch, columns: Mapping[str, list[str]]
) -> dict[str, pa.RecordBatch]:
    if len(columns) == 1:
        return dict.fromkeys(columns, batch)
    source_ids = batch["_input"].to_numpy()
    return {
        name: _take_rows(
            batch.select(input_columns), np.flatnonzero(source_ids == source_id)
        )
        for source_id, (name, input_columns) in enumerate(columns.items())
    }


def _take_rows(batch: pa.RecordBatch, indices: np.ndarray) -> pa.RecordBatch:
    """Return the rows at ascending ``indices``, using a zero-copy slice if they are contiguous."""
    if len(indices) and indices[-1] - indices[0] < len(indices):
        return batch.slice(indices[0], len(indices))
    return batch.take(indices)


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    pending, n_rows = [], 0
    for batch in batches:
        pending.append(batch)
        n_rows += len(batch)
        if n_rows >= min_rows:
            yield pa.concat_batches(pending)
            pending, n_rows = [], 0
    if n_rows:
        yield pa.concat_batches(pending)


def bundle_rows(df: DataFrame, key: str, max_rows: int = _BUNDLE_ROWS) -> DataFrame:
    """Pack up to ``max_rows`` nearby rows with the same int ``key`` into a bundle: one row of parallel arrays.

    There is no shuffle, so a key may have many bundles. Bundles are far cheaper to copy and shuffle than their rows.
    """
    value_columns = {name: dtype for name, dtype in df.dtypes if name != key}

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches, _BUNDLE_ROWS):
            batch = batch.take(pc.sort_indices(batch[key]))
            starts = np.union1d(
                run_starts(batch[key].to_numpy()), np.arange(0, len(batch), max_rows)
            )
            offsets = np.append(starts, len(batch)).astype(np.int32)
            arrays = {
                name: pa.ListArray.from_arrays(offsets, batch[name])
                for name in value_columns
            }
            yield pa.record_batch({key: batch[key].take(starts), **arrays})
        release_memory()

    fields = [
        f"{key} int",
        *(f"{name} array<{dtype}>" for name, dtype in value_columns.items()),
    ]
    return df.mapInArrow(bundle_partition, ", ".join(fields))


def unbundle_rows(bundles: pa.Table | pa.RecordBatch) -> pa.Table:
    """Flatten the output of :func:`bundle_rows`, repeating scalar columns for every row in a bundle."""
    array_columns = [
        field.name for field in bundles.schema if pa.types.is_list(field.type)
    ]
    lengths = pc.list_value_length(bundles[array_columns[0]]).to_numpy()
    return pa.table(
        {
            name: (
                pc.list_flatten(column)
                if name in array_columns
                else np.repeat(column.to_numpy(), lengths)
            )
            for name, column in zip(bundles.column_names, bundles.columns)
        }
    )


def unbundle_in_chunks(bundles: Rows) -> Iterator[pa.Table]:
    """Apply :func:`unbundle_rows` to a few bundles at a time to limit downstream memory usage."""
    for batch in [bundles] if isinstance(bundles, pa.Table) else bundles:
        array_column = next(
            field.name for field in batch.schema if pa.types.is_list(field.type)
        )
        end_offsets = np.cumsum(pc.list_value_length(batch[array_column]).to_numpy())
        for low, high in pairwise(
            [*run_starts(end_offsets // _BATCH_ROWS), len(batch)]
        ):
            yield unbundle_rows(batch[low:high])

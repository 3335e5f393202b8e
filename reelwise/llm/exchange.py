"""Shuffle large numbers of small integer records as packed batches ("parcels") instead of one row per record.

A parcel DataFrame has two columns: ``key``, the shuffle key, and ``payload``, the packed records.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from reelwise.cluster.memory import release_memory
from reelwise.cluster.scratch import Scratch
from reelwise.cluster.settings import count_chunks, shard_count, max_rows_per_task
from reelwise.functions.arrays import locate, run_starts
from reelwise.llm.rows import Batches, slice_batches, map_batches, utf8
from reelwise.llm.texts import Texts, lists, mix64, split_by_size

Records = Sequence[np.ndarray]

PARCELS = "key long, payload binary"

# Maximum number of columns per record. The per-task row limit is divided by this to get the record limit.
_RECORD_WIDTH = 6
_RECORDS_PER_PARCEL = 128
_LEAST_FAN_OUT = 8
_BLOCK_BITS = 20
_ARROW_BYTES = 3 << 20


def create_large_value_scratch(spark: SparkSession) -> Scratch:
    """Create scratch storage tuned for large values, with zstd compression, small row groups and small batches."""
    options = {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": "1",
        "parquet.block.size": str(8 << 20),
        "parquet.page.size.row.check.min": "1",
        "parquet.enable.dictionary": "false",
    }
    return Scratch(
        spark,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(_ARROW_BYTES)},
        **options
    )


def max_records_per_task(spark: SparkSession) -> int:
    """Return the approximate number of records a task can hold."""
    return count_chunks(max_rows_per_task(spark), _RECORD_WIDTH)


def bucket_count(spark: SparkSession, n_records: int) -> int:
    """Return the number of buckets needed to fit each one in a task and keep all cores busy."""
    return shard_count(spark, n_records * _RECORD_WIDTH)


def pack(*columns: np.ndarray) -> bytes:
    """Serialize non-empty, equal-length int64 columns, each as its minimum plus byte planes of the offsets from it."""
    header = [len(columns), len(columns[0])]
    planes = []
    for column in columns:
        min_value = int(column.min())
        width = ((int(column.max()) - min_value).bit_length() + 7) // 8
        header += [min_value, width]
        planes.append(
            (column - min_value).view(np.uint8).reshape(-1, 8).T[:width].copy()
        )
    return b"".join([np.array(header, np.int64), *planes])


def unpack(*payloads: bytes) -> np.ndarray:
    """Deserialize one or more payloads into an array of shape ``(n_columns, n_records)``."""
    shapes = [np.frombuffer(payload, np.int64, 2).tolist() for payload in payloads]
    records = np.zeros((shapes[0][0], sum(count for _, count in shapes)), np.int64)
    start = 0
    for payload, (n_columns, count) in zip(payloads, shapes):
        layout = (
            np.frombuffer(payload, np.int64, 2 * n_columns, 16).reshape(-1, 2).tolist()
        )
        planes = iter(
            np.frombuffer(payload, np.uint8, offset=16 * (n_columns + 1)).reshape(
                -1, count
            )
        )
        for column, (min_value, width) in zip(
            records[:, start : start + count], layout
        ):
            for plane in range(width):
                column.view(np.uint8)[plane::8] = next(planes)
            column += min_value
        start += count
    return records


def parcels(keys: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Pack records into one parcel per distinct key, preserving their order within each key."""
    fits_uint16 = len(keys) and int(keys.max()) - int(keys.min()) < 1 << 16
    order = np.argsort(keys.astype(np.uint16) if fits_uint16 else keys, kind="stable")
    keys, columns = keys[order], [column[order] for column in columns]
    starts = run_starts(keys)
    payloads = [
        pack(*(column[a:b] for column in columns))
        for a, b in zip(starts, [*starts[1:], len(keys)])
    ]
    return pa.record_batch(
        {"key": keys[starts], "payload": pa.array(payloads, pa.binary())}
    )


class ShuffleRouter:
    """Routes parcels to roughly ``n_keys`` keys through a multi-stage shuffle with bounded fan-out.

    A task writing directly to a large number of keys would produce parcels of only a record or two. Instead, it writes
    to a bounded number of key groups, and as many relay stages as needed merge and repartition each group's parcels.
    """

    def __init__(self, spark: SparkSession, n_keys: int):
        self._fan_out = max(
            _LEAST_FAN_OUT, max_records_per_task(spark) // _RECORDS_PER_PARCEL
        )
        self._n_relays = next(
            n for n in itertools.count() if self._fan_out ** (n + 1) >= n_keys
        )

    def parcels(
        self, keys: np.ndarray, *columns: np.ndarray, passed: int = 0
    ) -> pa.RecordBatch:
        """Pack records into parcels for the next stage. ``passed`` is the number of relay stages completed."""
        if passed == self._n_relays:
            return parcels(keys, *columns)
        return parcels(mix64(keys) % self._fan_out ** (passed + 1), keys, *columns)

    def relayed(self, sent: DataFrame) -> DataFrame:
        """Run the output of :meth:`parcels` through all relay stages and return parcels with their final keys."""
        for stage in range(1, self._n_relays + 1):
            rebalanced_df = sent.hint("rebalance", "key").sortWithinPartitions("key")
            sent = map_batches(
                rebalanced_df, partial(self._forward, passed=stage), PARCELS
            )
        return sent

    def _forward(self, batches: Batches, passed: int) -> Batches:
        for batch in slice_batches(batches, "payload", _ARROW_BYTES):
            yield self.parcels(*unpack(*batch["payload"].to_pylist()), passed=passed)


def per_key(
    sent: DataFrame,
    step: Callable[[int, np.ndarray], pa.RecordBatch],
    schema: str = PARCELS,
) -> DataFrame:
    """Group parcels by key and call ``step`` with each key and all of its records."""

    def process_group(group: pa.Table) -> pa.Table:
        result = step(group["key"][0].as_py(), unpack(*group["payload"].to_pylist()))
        release_memory()
        return pa.table(result)

    return sent.groupBy("key").applyInArrow(process_group, schema)


def map_rows(
    df: DataFrame, step: Callable[..., pa.RecordBatch], schema: str = PARCELS
) -> DataFrame:
    """Call ``step`` with the values of each row. Intended for DataFrames with large rows."""

    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row in zip(*batch.columns):
                yield step(*(value.as_py() for value in row))

    return map_batches(df, process_batches, schema)


def iter_blocks(
    batches: Iterable[pa.RecordBatch], size_col: str, limit: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Rebatch a partition into blocks whose ``size_col`` totals up to ``limit``, with ids in partition and row order."""
    block_id = TaskContext.get().partitionId() << _BLOCK_BITS
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        pending = [
            rows[chunk] for chunk in split_by_size(rows[size_col].to_numpy(), limit)
        ]
        while len(pending) > 1:
            yield block_id, pending.pop(0)
            block_id += 1
    if pending:
        yield block_id, pending[0]


def find_repeated_occurrences(
    docs: DataFrame, extract_fn: Callable[[Texts], Records], expected: int
) -> DataFrame:
    """Return ``(doc_id, found)``: each document's sorted occurrence values whose fingerprint repeats in the corpus.

    ``extract_fn`` returns occurrences as columns: text index, fingerprint and an optional value, which defaults to the
    fingerprint. ``expected`` is the estimated total number of occurrences. To avoid skew, each batch sends only two
    occurrences of a frequent fingerprint to its usual bucket. The rest are salted to a batch-specific bucket, where
    they still match each other as duplicates. Documents with a null id are ignored.
    """
    n_buckets = bucket_count(docs.sparkSession, expected)
    router = ShuffleRouter(docs.sparkSession, n_buckets)

    def route_occurrences(batches: Batches) -> Batches:
        for batch in slice_batches(batches, limit=_ARROW_BYTES):
            doc_ids = batch["doc_id"].to_numpy()
            doc_indices, fingerprints, *values = extract_fn(Texts.of(batch["text"]))
            salted = fingerprints + _excess_occurrence_mask(fingerprints) * mix64(
                doc_ids[:1] + 1
            )
            yield router.parcels(
                mix64(salted) % n_buckets, doc_ids[doc_indices], fingerprints, *values
            )

    def filter_repeated(_: int, records: np.ndarray) -> pa.RecordBatch:
        sorted_hashes = np.sort(records[1])
        is_repeated = (
            locate(
                sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]],
                pa.array(records[1]),
            )
            >= 0
        )
        doc_ids = records[0][is_repeated]
        return router.parcels(
            mix64(doc_ids) % n_buckets, doc_ids, records[-1][is_repeated]
        )

    def group_by_document(_: int, records: np.ndarray) -> pa.RecordBatch:
        doc_ids, values = records[:, np.lexsort(records[::-1])]
        starts = run_starts(doc_ids)
        return pa.record_batch(
            {
                "doc_id": doc_ids[starts],
                "found": lists(values, np.append(starts, len(values))),
            }
        )

    # Sort the rows so that a retried task forms the same batches and therefore picks the same buckets.
    texts_df = (
        docs.select(docs["doc_id"].cast("long"), utf8().alias("text"))
        .dropna()
        .sortWithinPartitions("doc_id")
    )
    repeated_df = per_key(
        router.relayed(map_batches(texts_df, route_occurrences, PARCELS)),
        filter_repeated,
    )
    return per_key(
        router.relayed(repeated_df), group_by_document, "doc_id long, found array<long>"
    )


def _excess_occurrence_mask(fingerprints: np.ndarray) -> np.ndarray:
    """Return a mask selecting all but two occurrences of each fingerprint that appears at least four times."""
    sorted_hashes = np.sort(fingerprints)
    mask = (
        locate(
            sorted_hashes[3:][sorted_hashes[3:] == sorted_hashes[:-3]],
            pa.array(fingerprints),
        )
        >= 0
    )
    frequent = np.flatnonzero(mask)
    frequent = frequent[np.argsort(fingerprints[frequent], kind="stable")]
    starts = run_starts(fingerprints[frequent])
    mask[frequent[starts]] = mask[frequent[starts + 1]] = False
    return mask

"""Tokenize a corpus and store its token ids, compressed with a Huffman code built from corpus-wide frequencies.

In a DataFrame, ``ids`` is a binary column of little-endian unsigned 32-bit integers. A token directory contains three
Parquet tables, so Spark handles the commits and any file system can be used:

``data``
    One row per document, sorted by ``doc_id`` across files: ``n_tokens``, the encoded ``bits``, the bit offset of each
    block (``checkpoints``), the file index (``shard``) and the document's token ``offset`` within that shard.
``shards``
    The number of tokens preceding each shard.
``code``
    The codeword length of each token id, and the block size. Written last, so it also acts as the completion marker.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from reelwise.cluster.joins import lookup_join
from reelwise.cluster.settings import shard_count
from reelwise.llm.exchange import create_large_value_scratch
from reelwise.llm.huffman import CanonicalCode, code_lengths
from reelwise.llm.rows import (
    Batches,
    slice_batches,
    map_batches,
    with_computed_columns,
    with_text_columns,
)
from reelwise.llm.texts import (
    BATCH_BYTES,
    Texts,
    lengths_to_bounds,
    lists,
    concat_ranges,
    split_by_size,
)

_ID_BYTES = 4
_MAX_CACHED_IDS = 10_000_000
_WORDS_PER_CALL = 200
# Tokens per output file, as a multiple of the rows per numeric task.
_FILE_FACTOR = 4


def tokenize(
    docs: DataFrame, tokenizer_path: str, eos_id: int, word_by_word: bool = False
) -> DataFrame:
    """Add or replace ``ids``: the full text encoded with a ``tokenizers`` file (no special tokens), plus ``eos_id``.

    Set ``word_by_word`` only if the tokenizer splits on whitespace and discards it. Each worker then caches token ids
    per word, which is much faster. Null or empty text yields only ``eos_id``. Rows are encoded independently.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        # Workers reuse a broadcast value across tasks, so it also caches the encoder that the first task creates.
        broadcast_state = docs.sparkSession.sparkContext.broadcast(
            {"definition": file.read()}
        )

    def encode(texts: Texts) -> dict:
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = (_CachingWordEncoder if word_by_word else _TextEncoder)(
                Tokenizer.from_str(state["definition"])
            )
        ids, bounds = state["encoder"].encode(texts)
        ids_with_eos = np.insert(ids, bounds[1:], eos_id).astype("<u4")
        return {
            "ids": Texts(
                ids_with_eos.view(np.uint8),
                _ID_BYTES * (bounds + np.arange(len(bounds))),
            ).column()
        }

    # Use larger batches than usual, because the word cache is copied once per batch.
    return with_text_columns(docs, encode, "ids binary", limit=4 * BATCH_BYTES)


class _TextEncoder:
    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            )
            for text in texts
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate(ids), lengths_to_bounds(
            np.array([len(doc_ids) for doc_ids in ids])
        )


class _CachingWordEncoder:
    """Encoder that caches token ids by word fingerprint and clears the cache when it exceeds its size limit."""

    def __init__(self, tokenizer: Tokenizer):
        # Words never contain a newline, so a dedicated newline token can delimit many words in a single call.
        tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self._tokenizer = tokenizer
        self._break_id = tokenizer.token_to_id("\n")
        self._forget()

    def _forget(self) -> None:
        self._known, self._ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)
        self._starts, self._lengths = np.zeros((2, 0), np.int32)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        if len(self._ids) > _MAX_CACHED_IDS:
            self._forget()
        words = texts.words()
        fingerprints, inverse = np.unique(words.fingerprints(), return_inverse=True)
        word_idx = np.zeros(len(fingerprints), np.int64)
        word_idx[inverse] = np.arange(len(inverse))
        is_miss = np.searchsorted(self._known, fingerprints) == np.searchsorted(
            self._known, fingerprints, "right"
        )
        self._learn(fingerprints[is_miss], words.texts(word_idx[is_miss]))
        cache_idx = np.searchsorted(self._known, fingerprints)
        lengths = self._lengths[cache_idx][inverse]
        return (
            self._ids[concat_ranges(self._starts[cache_idx][inverse], lengths)],
            lengths_to_bounds(lengths)[words.bounds],
        )

    def _learn(self, fingerprints: np.ndarray, words: Texts) -> None:
        lines = np.insert(words.data, words.bounds[1:], ord("\n"))
        split_points = (words.bounds + np.arange(len(words) + 1))[
            _WORDS_PER_CALL::_WORDS_PER_CALL
        ]
        ids = []
        for chunk in np.split(lines, split_points):
            text = chunk.tobytes().decode(errors="replace")
            ids += self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        ids = np.array(ids, np.uint32)
        delimiter_idx = np.flatnonzero(ids == self._break_id)
        lengths = np.diff(delimiter_idx, prepend=-1) - 1
        insert_idx = np.searchsorted(self._known, fingerprints)
        self._known = np.insert(self._known, insert_idx, fingerprints)
        self._starts = np.insert(
            self._starts, insert_idx, len(self._ids) + lengths_to_bounds(lengths)[:-1]
        )
        self._lengths = np.insert(self._lengths, insert_idx, lengths)
        self._ids = np.append(self._ids, np.delete(ids, delimiter_idx))


def write_token_files(
    tokens: DataFrame, path: str, max_bits: int = 18, block_size: int = 256
) -> None:
    """Write ``doc_id`` and ``ids`` to a new token directory, ignoring other columns.

    All rows are written regardless of length, with null ``ids`` treated as empty. Null ``doc_id`` values sort first,
    and ties are broken by a hash of the encoded bits. Empty input produces a directory with no documents.
    """
    spark = tokens.sparkSession
    with create_large_value_scratch(spark) as scratch:
        raw = scratch.store(
            tokens.selectExpr("bigint(doc_id) AS doc_id", "coalesce(ids, X'') AS ids")
        )
        counts = map_batches(
            raw.select("ids"), _count_ids, "token_id long, n long"
        ).groupBy("token_id")
        # Safe to collect: at most one row per vocabulary entry.
        counts = counts.agg(F.sum("n").alias("n")).toArrow().sort_by("token_id")
        token_ids = counts["token_id"].to_numpy()
        lengths = code_lengths(counts["n"].to_numpy(), max_bits)
        codec = CanonicalCode(token_ids, lengths, block_size)

        def encode(column: pa.Array) -> dict:
            ids = Texts.of(column)
            bits, *checkpoints = codec.encode(
                ids.data.view("<u4"), ids.bounds // _ID_BYTES
            )
            n_tokens = np.diff(ids.bounds) // _ID_BYTES
            return {
                "n_tokens": n_tokens,
                "checkpoints": lists(*checkpoints),
                "bits": bits.column(),
            }

        encoded = with_computed_columns(
            raw,
            F.col("ids"),
            encode,
            "n_tokens long, checkpoints array<long>, bits binary",
        )
        encoded = scratch.store(encoded.drop("ids"))
        scratch.free(raw)
        sort_keys = "doc_id", F.xxhash64("bits"), "n_tokens"
        n_files = shard_count(spark, int(counts["n"].to_numpy().sum()) // _FILE_FACTOR)
        sorted_docs = encoded.repartitionByRange(
            n_files, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        sorted_docs = sorted_docs.withColumn("shard", F.spark_partition_id())
        with_offsets = map_batches(
            sorted_docs, _with_offsets, f"{sorted_docs.schema.toDDL()}, offset long"
        )
        with_offsets.write.option("parquet.block.size", 16 << 20).parquet(
            f"{path}/data", compression="none"
        )

    # Safe to collect: one row per file.
    shard_sizes = (
        spark.read.parquet(f"{path}/data")
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n"))
        .toArrow()
    )
    shard_sizes = shard_sizes.sort_by("shard")
    shards = pa.table(
        {
            "shard": shard_sizes["shard"],
            "before": lengths_to_bounds(shard_sizes["n"].to_numpy())[:-1],
        }
    )
    codebook = pa.table(
        {
            "token_id": token_ids,
            "n_bits": lengths,
            "block": np.full(len(lengths), block_size),
        }
    )
    for name, table in (("shards", shards), ("code", codebook)):
        spark.createDataFrame(table).coalesce(1).write.parquet(f"{path}/{name}")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, n_coded_bytes, ids)``, where ``start`` is the document's global token offset."""
    codebook = spark.read.parquet(f"{path}/code").toArrow()
    codec = CanonicalCode(
        codebook["token_id"].to_numpy(),
        codebook["n_bits"].to_numpy(),
        pc.max(codebook["block"]).as_py() or 1,
    )

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in split_by_size(batch["n_tokens"].to_numpy(), BATCH_BYTES):
                rows = batch[row_slice]
                n_tokens = rows["n_tokens"].to_numpy()
                ids = codec.decode(
                    Texts.of(rows["bits"]),
                    rows["checkpoints"].flatten().to_numpy(),
                    n_tokens,
                )
                column = Texts(
                    ids.astype("<u4").view(np.uint8),
                    _ID_BYTES * lengths_to_bounds(n_tokens),
                ).column()
                yield rows.drop_columns(["checkpoints", "bits"]).append_column(
                    "ids", column
                )

    data = lookup_join(
        spark.read.parquet(f"{path}/data"),
        spark.read.parquet(f"{path}/shards"),
        "shard",
    )
    data = data.selectExpr(
        "doc_id",
        "before + offset AS start",
        "n_tokens",
        "bigint(length(bits)) AS n_coded_bytes",
        "checkpoints",
        "bits",
    )
    return map_batches(
        data,
        decode,
        "doc_id long, start long, n_tokens long, n_coded_bytes long, ids binary",
    )


def _count_ids(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "ids", _ID_BYTES * BATCH_BYTES):
        counts = np.bincount(Texts.of(batch["ids"]).data.view("<u4"))
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "n": counts[counts > 0]}
        )


def _with_offsets(batches: Batches) -> Batches:
    next_offset = 0
    for batch in batches:
        *offsets, next_offset = next_offset + lengths_to_bounds(
            batch["n_tokens"].to_numpy()
        )
        yield batch.append_column("offset", pa.array(offsets, pa.int64()))

"""Detect benchmark contamination in a training corpus by searching each shard's suffix array for every test suffix.

Words are alphanumeric sequences with A-Z lowercased, and are compared by 64-bit fingerprints. A shard is one megabyte
of documents and is indexed by the task that reads it, so the corpus is never shuffled. The benchmark is sent to the
executors in blocks sized to the broadcast limit; each block requires one pass over the corpus.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.cluster.scratch import Scratch, materialize
from reelwise.cluster.settings import max_broadcast_bytes, count_chunks
from reelwise.functions.arrays import locate
from reelwise.llm.rows import (
    Batches,
    slice_batches,
    map_batches,
    total_span_length,
    total,
    utf8,
    with_text_columns,
)
from reelwise.llm.suffix_index import SuffixIndex
from reelwise.llm.texts import (
    ALPHANUMERIC,
    Texts,
    lengths_to_bounds,
    span_mask,
    lists,
    segment_ids,
    concat_ranges,
)

_LEAST_BLOCK_BYTES = 1 << 12
_SUFFIXES_PER_SEARCH = 1 << 18
_MATCHES_SCHEMA = (
    "n_words long, hits array<struct<start long, end long>>, items array<string>"
)
_OUTPUT_COLUMNS = ("n_words", "hits", "items", "n_hit", "contaminated")


class _BenchmarkBlock:
    """A block of benchmark items, encoded as a single sequence of 1-based word ids."""

    def __init__(self, table: pa.Table):
        words = Texts.of(table["text"].combine_chunks()).lowered().words(ALPHANUMERIC)
        self.vocabulary, word_ids = np.unique(words.fingerprints(), return_inverse=True)
        self.symbols = (word_ids + 1).astype(np.int32)
        self.bounds = words.bounds
        self.ids = table["item_id"].combine_chunks()


class _CorpusShard:
    """A batch of documents and their suffix array. Matches stop at document ends and at words not in the benchmark."""

    def __init__(self, texts: Texts, items: _BenchmarkBlock):
        words = texts.lowered().words(ALPHANUMERIC)
        symbols = np.insert(
            locate(items.vocabulary, pa.array(words.fingerprints())) + 1,
            words.bounds[1:],
            0,
        )
        self.bounds = words.bounds + np.arange(len(words.bounds))
        self.index = SuffixIndex(symbols, np.diff(items.bounds).max(initial=0))
        starts = np.arange(len(items.symbols))
        lengths = np.repeat(items.bounds[1:], np.diff(items.bounds)) - starts
        self.longest = np.zeros(len(starts), np.int64)
        for chunk in np.array_split(
            starts, count_chunks(len(starts), _SUFFIXES_PER_SEARCH)
        ):
            self.longest[chunk] = self.index.search(
                items.symbols, chunk, lengths[chunk]
            )[1]

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to its document index and its word offset within that document."""
        doc_indices = np.searchsorted(self.bounds, positions, "right") - 1
        return doc_indices, positions - self.bounds[doc_indices]


def _blocks(benchmark: DataFrame) -> list[DataFrame]:
    items = benchmark.select(
        F.col("item_id").cast("string"), utf8().alias("text")
    ).distinct()
    max_block_bytes = max(
        max_broadcast_bytes(benchmark.sparkSession), _LEAST_BLOCK_BYTES
    )
    n_blocks = count_chunks(
        total(items, F.length("text") + F.coalesce(F.length("item_id"), F.lit(0)) + 16),
        max_block_bytes,
    )
    return [
        items.filter(f"pmod(xxhash64(item_id, text), {n_blocks}) = {block_no}")
        for block_no in range(n_blocks)
    ]


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Add columns describing the overlap between each full ``text`` and the benchmark's ``(item_id, text)`` rows.

    A match must span ``window`` words, or an entire item if the item is shorter. ``hits`` holds the matched word spans,
    ``n_hit`` their total length, and ``items`` the matched ids as sorted strings. A document is ``contaminated`` if it
    has a match and its matches cover at least ``min_percent`` percent of its ``n_words``.

    Null and empty texts have no words in either input. Duplicate items count once, and items with a null id produce
    hits but are omitted from ``items``. Each document is evaluated independently, so null ids and duplicate rows are
    preserved. Existing columns with the output names are overwritten.
    """
    result_df = docs.drop(*_OUTPUT_COLUMNS).select(
        F.struct("*").alias("row"), F.array().alias("seen"), F.array().alias("named")
    )
    *earlier_blocks, last_block = _blocks(benchmark)

    def add_block_matches(df: DataFrame, block: DataFrame) -> DataFrame:
        find_block_hits = partial(
            _find_hits, items=_BenchmarkBlock(block.toArrow()), window=window
        )
        merge_exprs = "concat(seen, hits) AS seen", "array_union(named, items) AS named"
        return with_text_columns(
            df, find_block_hits, _MATCHES_SCHEMA, "row.text"
        ).selectExpr("row", "n_words", *merge_exprs)

    with Scratch(docs.sparkSession) as scratch:
        for block_no, block in enumerate(earlier_blocks):
            previous_df, result_df = result_df, (
                scratch.keep if block is earlier_blocks[-1] else scratch.store
            )(add_block_matches(result_df, block))
            if block_no:
                scratch.free(previous_df)
    # Merge overlapping spans: with starts and ends sorted separately, a span begins where a start exceeds the previous end.
    boundary_exprs = "sort_array(seen.start) AS starts", "sort_array(seen.end) AS ends"
    hits_expr = """zip_with(
        filter(starts, (at, i) -> i = 0 OR at > ends[i - 1]),
        filter(ends, (at, i) -> i = size(ends) - 1 OR at < starts[i + 1]),
        (a, b) -> struct(a AS start, b AS end)) AS hits"""
    result_df = add_block_matches(result_df, last_block).selectExpr(
        "*", *boundary_exprs
    )
    result_df = result_df.selectExpr(
        "row.*", "n_words", hits_expr, "sort_array(named) AS items"
    )
    result_df = result_df.withColumn("n_hit", total_span_length("hits"))
    return result_df.withColumn(
        "contaminated",
        F.expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent:d} * n_words"),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the documents flagged by :func:`with_contamination`, preserving the input schema."""
    wrapped_docs = docs.select(F.struct("*").alias("own"), "text")
    return (
        with_contamination(wrapped_docs, benchmark, window, min_percent)
        .filter("NOT contaminated")
        .select("own.*")
    )


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, min_words: int = 5
) -> DataFrame:
    """Return each test suffix's longest exact corpus match as ``(item_id, item_offset, n_words, doc_id, doc_offset)``.

    Matches shorter than ``min_words`` are dropped. Offsets are 0-based word positions, and ties are broken by the
    lowest ``doc_id`` and offset. Nulls, empty texts and duplicates are handled as in :func:`with_contamination`.
    """

    def search_batches(batches: Batches, items: _BenchmarkBlock) -> Batches:
        for batch in slice_batches(batches):
            batch = batch.sort_by("doc_id", null_placement="at_start")
            shard = _CorpusShard(Texts.of(batch["text"]), items)
            starts = np.flatnonzero(shard.longest >= max(min_words, 1))
            interval_starts, interval_sizes, interval_ids = shard.index.intervals(
                items.symbols, starts, shard.longest[starts]
            )
            first_positions = np.minimum.reduceat(
                shard.index.suffixes[concat_ranges(interval_starts, interval_sizes)],
                lengths_to_bounds(interval_sizes)[:-1],
            )
            (doc_indices, offsets), item_indices = (
                shard.locate(first_positions[interval_ids]),
                segment_ids(items.bounds)[starts],
            )
            item_columns = {
                "item_id": items.ids.take(item_indices),
                "item_offset": starts - items.bounds[item_indices],
            }
            match_columns = {
                "n_words": shard.longest[starts],
                "doc_id": batch["doc_id"].take(doc_indices),
                "doc_offset": offsets,
            }
            yield pa.record_batch(item_columns | match_columns)

    texts = docs.select(F.col("doc_id").cast("long"), utf8().alias("text"))
    schema = (
        "item_id string, item_offset long, n_words long, doc_id long, doc_offset long"
    )
    best_match = F.expr(
        "min_by(struct(n_words, doc_id, doc_offset), struct(-n_words, doc_id, doc_offset)) AS best"
    )

    def find_block_matches(block: DataFrame) -> DataFrame:
        matches = map_batches(
            texts,
            partial(search_batches, items=_BenchmarkBlock(block.toArrow())),
            schema,
        )
        return materialize(select_best_matches(matches))

    def select_best_matches(matches: DataFrame) -> DataFrame:
        return (
            matches.groupBy("item_id", "item_offset")
            .agg(best_match)
            .select("item_id", "item_offset", "best.*")
        )

    return select_best_matches(
        reduce(DataFrame.union, map(find_block_matches, _blocks(benchmark)))
    )


def _find_hits(texts: Texts, items: _BenchmarkBlock, window: int) -> dict:
    shard = _CorpusShard(texts, items)
    item_indices = segment_ids(items.bounds)
    min_lengths = np.minimum(np.diff(items.bounds), window)[item_indices]
    starts = np.flatnonzero(shard.longest >= min_lengths)
    interval_starts, interval_sizes, interval_ids = shard.index.intervals(
        items.symbols, starts, min_lengths[starts]
    )
    match_lengths = np.zeros(len(interval_sizes), np.int64)
    np.maximum.at(match_lengths, interval_ids, min_lengths[starts])
    positions = shard.index.suffixes[concat_ranges(interval_starts, interval_sizes)]
    hit_mask = span_mask(
        positions,
        positions + np.repeat(match_lengths, interval_sizes),
        shard.bounds[-1],
    )
    hit_starts, hit_ends = (
        np.flatnonzero(np.diff(hit_mask, prepend=False)).reshape(-1, 2).T
    )
    doc_indices, offsets = shard.locate(hit_starts)
    hits = pa.StructArray.from_arrays(
        [offsets, offsets + hit_ends - hit_starts], ["start", "end"]
    )

    interval_docs = pa.table(
        {
            "interval": segment_ids(lengths_to_bounds(interval_sizes)),
            "document": shard.locate(positions)[0],
        }
    )
    interval_items = pa.table(
        {"interval": interval_ids, "item_id": items.ids.take(item_indices[starts])}
    ).drop_null()
    pairs = _drop_duplicates(interval_docs).join(
        _drop_duplicates(interval_items),
        "interval",
        join_type="inner",
        use_threads=False,
    )
    doc_items = _drop_duplicates(pairs.drop_columns("interval")).sort_by("document")
    doc_range = np.arange(len(texts) + 1)
    return {
        "n_words": np.diff(shard.bounds) - 1,
        "hits": lists(hits, np.searchsorted(doc_indices, doc_range)),
        "items": lists(
            doc_items["item_id"].combine_chunks(),
            np.searchsorted(doc_items["document"].to_numpy(), doc_range),
        ),
    }


def _drop_duplicates(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])

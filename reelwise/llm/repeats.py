"""Deduplicate substrings across a corpus using a distributed suffix array.

1. A lossless prefilter drops text that cannot be part of a repeat. Equal windows share the same minimum hash over
   their shorter substrings (winnowing), so only passages around a recurring minimizer remain candidates.
2. Identical passages are deduplicated before building the suffix array, which cuts the cost of large duplicate groups.
3. Passages are parsed into sequences of short phrases, and the difference-cover algorithm sorts their suffixes.
4. Adjacent suffixes are compared. Where they share a long prefix, an exact check of the few surrounding bytes finds the
   equal windows, and all but the earliest are marked as repeats. Bytes are compared by 64-bit fingerprints.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.cluster.joins import lookup_join, shuffle_join
from reelwise.cluster.scratch import Scratch
from reelwise.cluster.settings import count_chunks, max_rows_per_task
from reelwise.functions.arrays import run_starts
from reelwise.llm import exchange
from reelwise.llm.difference_cover import SuffixSorter
from reelwise.llm.exchange import Records, ShuffleRouter, iter_blocks, pack, unpack
from reelwise.llm.phrases import PhraseParser
from reelwise.llm.rows import Batches, deduplicate_by_doc_id, map_batches, total, utf8
from reelwise.llm.texts import (
    Texts,
    lengths_to_bounds,
    byte_class,
    segment_ids,
    concat_ranges,
    sliding_extreme,
    window_fingerprints,
)

_SCREEN_BYTES = 1 << 15
_WINDOWS_PER_SUFFIX = 8
# A suffix takes up to 80 bytes in the shuffle, so this caps each wave's disk usage at the size of the corpus text.
_CORPUS_BYTES_PER_SUFFIX_IN_FLIGHT = 80


def with_repeats(docs: DataFrame, window: int = 100) -> DataFrame:
    """Add ``repeats``: the maximal byte ranges ``(start, end)`` covered by ``window``-byte substrings seen earlier.

    "Earlier" means in a document with a smaller ``doc_id``, or at a smaller offset in the same document. Overlapping
    occurrences count, and windows never cross documents. Null, empty and short texts have no repeats, and there is no
    limit on text length. Rows are first deduplicated with :func:`~reelwise.llm.rows.deduplicate_by_doc_id`. An existing
    ``repeats`` column is replaced; all other columns are preserved.
    """
    docs = deduplicate_by_doc_id(docs.drop("repeats"))
    n_bytes = total(docs, F.octet_length(utf8()))
    with exchange.create_large_value_scratch(docs.sparkSession) as scratch:
        passages = scratch.store(
            _extract_candidate_passages(docs, scratch, window, n_bytes)
        )
        first_occurrences = passages.groupBy("passage").agg(
            F.min(F.struct("doc_id", "start")).alias("at")
        )
        first_occurrences = scratch.store(
            first_occurrences.selectExpr(
                "at.*", "bigint(length(passage)) AS length", "passage"
            )
        )
        duplicates = shuffle_join(
            passages, first_occurrences, ["doc_id", "start"], "left_anti"
        )
        spans = _find_repeated_windows(first_occurrences, scratch, window, n_bytes)
        repeats = scratch.keep(
            _merge_spans(
                spans.union(duplicates.selectExpr("doc_id", "start", "start + length"))
            )
        )
    joined = lookup_join(docs, repeats, "doc_id", "left", hot_keys=False)
    return joined.withColumn("repeats", F.coalesce("repeats", F.array()))


def _non_repeated_segments() -> Column:
    starts = F.concat(F.array(F.lit(0)), F.col("repeats.end"))
    ends = F.concat(F.col("repeats.start"), F.array(F.octet_length(utf8())))
    # Spark does not validate UTF-8 when casting between string and binary, so partial characters are preserved.
    return F.transform(
        F.array(utf8()),
        lambda data: F.zip_with(
            starts, ends, lambda a, b: data.substr(a + 1, b - a).cast("string")
        ),
    )[0]


def remaining_bytes() -> Column:
    """Return the bytes of ``text`` outside the ``repeats`` ranges."""
    return F.array_join(_non_repeated_segments(), "").cast("binary")


def remove_repeats(docs: DataFrame, window: int = 100) -> DataFrame:
    """Remove the ranges found by :func:`with_repeats` and drop documents that become empty.

    Partially removed characters are dropped entirely. Texts without repeats, including nulls, are unchanged.
    """
    trimmed = F.transform(
        _non_repeated_segments(),
        lambda segment: F.btrim(F.make_valid_utf8(segment), F.lit("\ufffd")),
    )
    no_repeats = F.size("repeats") == 0
    text = F.when(no_repeats, F.col("text")).otherwise(F.array_join(trimmed, ""))
    return (
        with_repeats(docs, window)
        .withColumn("text", text)
        .filter(no_repeats | (F.col("text") != ""))
        .drop("repeats")
    )


def _find_minimizers(texts: Texts, window: int, anchor: int) -> Records:
    """Return the text index, hash and offset of each ``anchor``-byte substring with the minimum hash in some window."""
    n_candidates = window - anchor + 1
    minimizers = [np.zeros((2, 0), np.int64)]
    padding = np.full(n_candidates - 1, np.iinfo(np.int64).min)
    for start in range(0, len(texts.data) - window + 1, _SCREEN_BYTES):
        hashes = window_fingerprints(
            texts.data[start : start + _SCREEN_BYTES + window - 1], anchor
        )
        min_hashes = np.concatenate(
            [padding, sliding_extreme(np.minimum, hashes, n_candidates), padding]
        )
        selected = np.flatnonzero(
            hashes == sliding_extreme(np.maximum, min_hashes, n_candidates)
        )
        minimizers.append(np.stack([start + selected, hashes[selected]]))
    offsets, hashes = np.concatenate(minimizers, axis=1)
    offsets, unique_idx = np.unique(offsets, return_index=True)
    text_idx = np.searchsorted(texts.bounds, offsets, "right") - 1
    in_bounds = offsets + anchor <= texts.bounds[text_idx + 1]
    return (
        text_idx[in_bounds],
        hashes[unique_idx][in_bounds],
        (offsets - texts.bounds[text_idx])[in_bounds],
    )


def _extract_candidate_passages(
    docs: DataFrame, scratch: Scratch, window: int, n_bytes: int
) -> DataFrame:
    """Return bounded-length passages as ``(doc_id, start, length, passage)``.

    Each occurrence of a recurring window falls within exactly one passage.
    """
    anchor = count_chunks(16 * window, 25)
    margin = window - anchor
    max_windows = _windows_per_passage(scratch)
    anchors = exchange.find_repeated_occurrences(
        docs,
        partial(_find_minimizers, window=window, anchor=anchor),
        2 * n_bytes // (margin + 2),
    )
    runs = anchors.selectExpr(
        "doc_id",
        f"filter(found, (at, i) -> i = 0 OR at - found[i - 1] > {window}) AS firsts",
        f"filter(found, (at, i) -> i = size(found) - 1 OR found[i + 1] - at > {window}) AS lasts",
    )
    texts = lookup_join(
        docs.select("doc_id", utf8().alias("data")),
        scratch.store(runs),
        "doc_id",
        hot_keys=False,
    )
    clipped_expr = f"struct(greatest(a - {margin}, 0) AS first, least(b, length(data) - {window}) AS last)"
    length_expr = f"least(run.last - at + 1, {max_windows}) + {window - 1}"
    passage_expr = f"struct(at AS start, {length_expr} AS length, substring(data, at + 1, {length_expr}) AS passage)"
    return texts.selectExpr(
        "bigint(doc_id) AS doc_id",
        f"""inline(flatten(transform(
            filter(zip_with(firsts, lasts, (a, b) -> {clipped_expr}), run -> run.first <= run.last),
            run -> transform(sequence(run.first, run.last, {max_windows}), at -> {passage_expr}))))""",
    )


def _windows_per_passage(scratch: Scratch) -> int:
    return count_chunks(exchange.max_records_per_task(scratch.spark), 4)


def _find_repeated_windows(
    passages: DataFrame, scratch: Scratch, window: int, n_bytes: int
) -> DataFrame:
    """Return ``(doc_id, start, end)`` for runs of windows that also occur earlier in the materialized ``passages``."""
    spark = scratch.spark
    parser = PhraseParser(window)
    block_bytes = 2 * exchange.max_records_per_task(spark)
    stride = 3 * count_chunks(block_bytes + window + 1, 3)
    n_windows = total(passages, "length")
    n_partitions = exchange.bucket_count(spark, n_windows // _WINDOWS_PER_SUFFIX)
    router = ShuffleRouter(spark, exchange.bucket_count(spark, n_windows))

    def build_blocks(batches: Batches) -> Batches:
        for key, rows in iter_blocks(batches, "length", block_bytes):
            data = Texts.of(rows["passage"]).data
            symbols = parser.symbols(data)
            layout = pack(
                *(rows[name].to_numpy() for name in ("doc_id", "start", "length"))
            )
            block = {
                "key": key,
                "symbols": pack(symbols),
                "data": data.tobytes(),
                "layout": layout,
            }
            yield pa.RecordBatch.from_pylist([block | {"size": len(symbols)}])

    def build_suffix_records(_: np.ndarray, data: bytes, layout: bytes) -> Records:
        return parser.suffixes(np.frombuffer(data, np.uint8), unpack(layout)[2])

    def compare_adjacent_suffixes(columns: Records) -> pa.RecordBatch:
        run_ids = np.cumsum(np.diff(columns[1], prepend=columns[1][0]) != 0)
        # The first and last runs of equal prefixes may continue in other buckets.
        is_boundary_run = (run_ids == 0) | (run_ids == run_ids[-1])
        candidates = np.flatnonzero(
            is_boundary_run | (np.bincount(run_ids)[run_ids] > 1)
        )
        suffix_idx, offsets, fingerprints = parser.windows(
            *(column[candidates] for column in columns[1:])
        )
        positions = (columns[0][candidates] // stride * stride)[suffix_idx] + offsets
        is_repeat = _has_earlier_occurrence(positions, fingerprints)
        unresolved = is_boundary_run[candidates][suffix_idx] & ~is_repeat
        cross_bucket = router.parcels(
            -1 - fingerprints[unresolved] % n_partitions,
            positions[unresolved],
            fingerprints[unresolved],
        )
        return pa.concat_batches([encode_runs(positions[is_repeat]), cross_bucket])

    def compare_across_buckets(_: int, records: np.ndarray) -> pa.RecordBatch:
        return encode_runs(records[0][_has_earlier_occurrence(*records)])

    def encode_runs(positions: np.ndarray) -> pa.RecordBatch:
        start_idx = run_starts(positions - np.arange(len(positions)))
        return router.parcels(
            *np.divmod(positions[start_idx], stride),
            np.diff(start_idx, append=len(positions)),
        )

    def runs_to_spans(block: pa.Table, encoded_runs: pa.Table) -> pa.Table:
        doc_ids, starts, lengths = unpack(block["layout"][0].as_py())
        bounds = lengths_to_bounds(lengths)
        repeat_mask = np.zeros(bounds[-1], np.uint8)
        if len(encoded_runs):
            repeat_mask[
                concat_ranges(*unpack(*encoded_runs["payload"].to_pylist()))
            ] = 1
        runs = Texts(repeat_mask, bounds).words(byte_class(b"\1"))
        passage_idx = segment_ids(runs.bounds)
        shift = starts[passage_idx] - bounds[passage_idx]
        ends = runs.ends + shift + window - 1
        return pa.table(
            {"doc_id": doc_ids[passage_idx], "start": runs.starts + shift, "end": ends}
        )

    # Number the blocks in corpus order so that a lower position means an earlier occurrence.
    sorted_passages = passages.repartitionByRange(
        n_partitions, "doc_id", "start"
    ).sortWithinPartitions("doc_id", "start")
    schema = "key long, symbols binary, data binary, layout binary, size long"
    blocks = scratch.store(map_batches(sorted_passages, build_blocks, schema))
    suffixes_per_wave = max(
        n_bytes // _CORPUS_BYTES_PER_SUFFIX_IN_FLIGHT, max_rows_per_task(spark)
    )
    compared = SuffixSorter(scratch, router, stride, suffixes_per_wave).visit_in_order(
        blocks.drop("size"),
        total(blocks, "size"),
        parser.core,
        build_suffix_records,
        compare_adjacent_suffixes,
        _WINDOWS_PER_SUFFIX,
    )
    routed = router.relayed(compared)
    repeat_runs = routed.filter("key >= 0").union(
        router.relayed(
            exchange.per_key(routed.filter("key < 0"), compare_across_buckets)
        )
    )
    by_block = (
        blocks.select("key", "layout")
        .groupBy("key")
        .cogroup(repeat_runs.groupBy("key"))
    )
    return by_block.applyInArrow(runs_to_spans, "doc_id long, start long, end long")


def _has_earlier_occurrence(
    positions: np.ndarray, fingerprints: np.ndarray
) -> np.ndarray:
    """Return a mask of the positions whose fingerprint also occurs at a lower position."""
    encoded = pa.array(fingerprints).dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_positions = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_positions, codes, positions)
    return positions > min_positions[codes]


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and return ``(doc_id, repeats)``."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_ids = spans.withColumn("gap", F.col("start") > prev_max_end).withColumn(
        "run", F.count_if("gap").over(doc_window)
    )
    merged = with_run_ids.groupBy("doc_id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("repeats")
    )

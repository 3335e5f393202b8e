"""Quality filters that flag texts whose compression ratio is an outlier for prose of the same length."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.cluster.joins import Lookup
from reelwise.llm.rows import utf8, with_text_columns
from reelwise.llm.texts import (
    NOT_SPACE,
    Texts,
    lengths_to_bounds,
    byte_class,
    span_mask,
    mix64,
    segment_ids,
    sums,
    hash_word_windows,
)

Band = tuple[int, float, float]

# Each band is (text size in bytes, min ratio, max ratio) for prose, where ratio is compressed / uncompressed size. Short
# texts barely compress, so the bands get lower and narrower as size grows. They are wide enough for any writing system.
PROSE_BANDS: Sequence[Band] = (
    (1, 0.50, 12.0),
    (64, 0.45, 1.30),
    (128, 0.40, 1.15),
    (256, 0.38, 1.05),
    (512, 0.33, 0.90),
    (1024, 0.27, 0.77),
    (4096, 0.21, 0.68),
    (16384, 0.17, 0.62),
    (65536, 0.14, 0.60),
)

_SYMBOLS = byte_class(b"#*$%&|<>")
_STARTS_WORD_CHARACTER = NOT_SPACE & ~byte_class(bytes(range(0x80, 0xC0)))
_REPEAT_WORDS = 8

# A peer group shares a language and a size class. This is the number of size classes per doubling of text length.
_CLASSES_PER_DOUBLING = 2
_PEER_KEYS = ("_language", "_size_class")
_LAST_CLASS = 31 * _CLASSES_PER_DOUBLING
_MIN_PEERS = 30
# Interquartile range (IQR) multipliers for a peer group's lower and upper bounds. The upper one is larger because names,
# numbers and foreign quotations make good prose harder to compress.
_REACH_BELOW, _REACH_ABOVE = 3, 6
# Minimum IQR, so that the band of a very uniform peer group does not collapse to zero width.
_MIN_SPREAD = 0.01

_QUALITY_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    ratio double, repetitive_share double, incompressible_share double, verdict string"""


def with_quality(
    docs: DataFrame,
    bands: Sequence[Band] = PROSE_BANDS,
    chunk_bytes: int = 1024,
    max_share: float = 0.3,
    level: int = 3,
) -> DataFrame:
    """Add each text's zstandard compression ``ratio``, a quality ``verdict``, and counts for downstream filters.

    The full text and each of its chunks are checked against the band for their length, interpolated from ``bands``.
    ``repetitive_share`` and ``incompressible_share`` are the fractions of bytes in chunks below and above their band;
    they detect texts whose outlier chunks cancel out. The verdict is ``repetitive`` or ``incompressible`` if the full
    text, or more than ``max_share`` of it, is outside the band, and ``ok`` otherwise.

    Words are split on ASCII whitespace. ``word_chars`` counts their characters, ``n_symbols`` counts characters in
    ``#*$%&|<>``, ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts
    words covered by an 8-gram that occurs more than once in the text.

    Null or empty texts get the verdict ``empty``, a null ratio and zero counts. Each row is evaluated independently and
    in full, so null ids and duplicate rows are preserved. Existing columns with the output names are overwritten.
    """
    compute_compression = partial(
        _compute_compression_stats,
        bands=bands,
        chunk_bytes=chunk_bytes,
        max_share=max_share,
        level=level,
    )
    return with_text_columns(
        docs,
        lambda texts: _compute_text_stats(texts) | compute_compression(texts),
        _QUALITY_SCHEMA,
    )


def with_peer_verdicts(scored_docs: DataFrame, language: Column) -> DataFrame:
    """Recheck texts marked ``ok`` by :func:`with_quality` against a narrower band for their language and length.

    The band is derived from the peer group's ratio quartiles, counting duplicates and most near-duplicates once. Texts
    below it become ``repetitive`` and texts above it ``incompressible``. Longer prose compresses at least as well, so a
    size class with too few peers inherits the upper bound of the nearest smaller class with enough. If there is none,
    or the language is null, the verdict is unchanged. All rows and columns are preserved. The input is scanned twice.
    """
    size_class = F.floor(_CLASSES_PER_DOUBLING * F.log2(F.length(utf8())))
    keyed_docs = scored_docs.withColumns(dict(zip(_PEER_KEYS, (language, size_class))))
    bands = Lookup.stored(
        _compute_peer_bands(
            keyed_docs.filter("verdict = 'ok'").select(*_PEER_KEYS, "text", "ratio")
        )
    )
    verdict_expr = """CASE WHEN verdict <> 'ok' THEN verdict WHEN ratio < _low THEN 'repetitive'
        WHEN ratio > _high THEN 'incompressible' ELSE 'ok' END"""
    return (
        bands.join(keyed_docs, _PEER_KEYS, "left")
        .withColumn("verdict", F.expr(verdict_expr))
        .drop(*bands.table.columns)
    )


def _compute_peer_bands(peers: DataFrame) -> DataFrame:
    minhash_groups = with_text_columns(
        peers, _compute_minhashes, "family long"
    ).groupBy(*_PEER_KEYS, "family")
    # Round to limit the number of distinct values that the exact percentile has to count.
    peer_groups = minhash_groups.agg(F.round(F.min("ratio"), 3).alias("ratio")).groupBy(
        *_PEER_KEYS
    )
    peer_stats = peer_groups.agg(
        F.count("*").alias("n"), F.percentile("ratio", [0.25, 0.75]).alias("quartiles")
    )
    source_class = F.col("own")
    q1 = F.col("quartiles")[0]
    q3 = F.col("quartiles")[1]
    next_class = F.lead(source_class, 1, _LAST_CLASS + 1).over(
        Window.partitionBy("_language").orderBy(source_class)
    )
    eligible_stats = peer_stats.filter(F.col("n") >= _MIN_PEERS).withColumnRenamed(
        "_size_class", "own"
    )
    filled_stats = eligible_stats.withColumn("last", next_class - 1).withColumn(
        "_size_class", F.explode(F.sequence(source_class, "last"))
    )
    iqr = F.greatest(q3 - q1, F.lit(_MIN_SPREAD))
    lower_bound = F.when(F.col("_size_class") == source_class, q1 - _REACH_BELOW * iqr)
    upper_bound = q3 + _REACH_ABOVE * iqr
    return filled_stats.select(
        *_PEER_KEYS, lower_bound.alias("_low"), upper_bound.alias("_high")
    )


def _compute_minhashes(texts: Texts) -> dict:
    """Compute a MinHash over each text's word n-grams. Duplicates and most near-duplicates share the same value."""
    words = texts.words()
    minhashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(
        minhashes, segment_ids(words.bounds), hash_word_windows(words, _REPEAT_WORDS)[0]
    )
    return {"family": minhashes}


def _compute_compression_stats(
    texts: Texts, bands: Sequence[Band], chunk_bytes: int, max_share: float, level: int
) -> dict:
    compress = zstandard.ZstdCompressor(level=level).compress
    band_bytes, min_ratios, max_ratios = np.array(bands).T

    def measure_compression(parts: list[bytes]) -> tuple[np.ndarray, ...]:
        sizes = np.array([max(len(part), 1) for part in parts], np.int64)
        ratios = np.array([len(compress(part)) for part in parts]) / sizes
        lower_bound, upper_bound = (
            np.interp(np.log(sizes), np.log(band_bytes), limits)
            for limits in (min_ratios, max_ratios)
        )
        return sizes, ratios, ratios < lower_bound, ratios > upper_bound

    full_texts = list(texts)
    lengths = np.diff(texts.bounds)
    sizes, ratios, too_low, too_high = measure_compression(full_texts)
    chunks = [
        text[start : start + chunk_bytes]
        for text in full_texts
        for start in range(0, len(text), chunk_bytes)
    ]
    chunk_sizes, _, *outlier_masks = measure_compression(chunks)
    share_below, share_above = (
        sums(chunk_sizes * mask, lengths_to_bounds(-(-lengths // chunk_bytes))) / sizes
        for mask in outlier_masks
    )
    exceeds_max_share = share_below + share_above > max_share
    conditions = [
        lengths == 0,
        too_low,
        too_high,
        exceeds_max_share & (share_below >= share_above),
        exceeds_max_share,
    ]
    verdicts = np.select(
        conditions,
        ["empty", "repetitive", "incompressible", "repetitive", "incompressible"],
        "ok",
    )
    ratios = pa.array(ratios, mask=lengths == 0)
    return {
        "ratio": ratios,
        "repetitive_share": share_below,
        "incompressible_share": share_above,
        "verdict": verdicts,
    }


def _compute_text_stats(texts: Texts) -> dict:
    words = texts.words()
    ngram_hashes, remaining_words = hash_word_windows(words, _REPEAT_WORDS)
    starts = np.flatnonzero(remaining_words >= _REPEAT_WORDS)
    keys = (ngram_hashes + mix64(segment_ids(words.bounds)))[starts]
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeat_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    lines_per_text = (
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    )
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": sums(texts.mapped(_STARTS_WORD_CHARACTER), texts.bounds),
        "n_symbols": sums(texts.mapped(_SYMBOLS), texts.bounds),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": sums(
            span_mask(
                repeat_starts, repeat_starts + _REPEAT_WORDS, len(remaining_words)
            ),
            words.bounds,
        ),
    }

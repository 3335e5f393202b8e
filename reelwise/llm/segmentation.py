"""N-best SentencePiece encoding and decoding of whole texts.

If two adjacent bytes never occur together in any piece, no piece can span them. A text's lattice splits at these points
into roughly word-sized chunks, so each batch needs only one lattice over its distinct chunks. The n best segmentations
can differ only in the n - 1 chunks with the smallest margin between their top two scores, so only those are searched.
"""

from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.llm.lattice import MAX_MARGIN, SCORE_UNIT, Lattice, Vocabulary
from reelwise.llm.rows import with_computed_columns, with_text_columns
from reelwise.llm.texts import Texts, lengths_to_bounds, lists, concat_ranges, sums

_EDIT_TYPE = "struct<start int, end int, ids array<int>>"
_SEGMENTATION_SCHEMA = f"ids array<int>, score double, alternatives array<struct<score double, edits array<{_EDIT_TYPE}>>>"


def encode(
    docs: DataFrame, model_path: str, n_best: int = 4, verify: bool = False
) -> DataFrame:
    """Add the best segmentation's ``ids`` and log probability ``score``, and the next best as ``alternatives``.

    Each alternative is stored as a score and a list of edits to ``ids``; :func:`alternative_ids` expands it. There are
    ``n_best - 1`` alternatives unless the text has fewer, and tie-breaking does not depend on batching. Text is not
    normalized, so decoding restores it exactly. Null and empty texts have no token IDs, and there is no limit on text
    length. Rows are encoded independently, including duplicates. Existing columns with the same names are replaced.

    If ``verify`` is set, the IDs are decoded in the same task and ``round_trip`` records whether they match the text.
    """
    vocabulary = Vocabulary(model_path)

    def encode_batch(texts: Texts) -> dict:
        encoded = _encode(texts, vocabulary, n_best)
        if verify:
            encoded["round_trip"] = pc.equal(
                _decode(encoded["ids"], vocabulary)["decoded"], texts.column()
            )
        return encoded

    return with_text_columns(
        docs, encode_batch, _SEGMENTATION_SCHEMA + ", round_trip boolean" * verify
    )


def alternative_ids(alternative: Column, ids_col: str = "ids") -> Column:
    """Return the full token ID sequence of one of the ``alternatives`` by applying its edits to ``ids_col``."""

    def apply_edit(acc: Column, edit: Column) -> Column:
        before = F.slice(acc, 1, edit["start"])
        after = F.slice(acc, edit["end"] + 1, F.size(acc))
        return F.concat(before, edit["ids"], after)

    return F.aggregate(F.reverse(alternative["edits"]), F.col(ids_col), apply_edit)


def decode(df: DataFrame, model_path: str, ids_col: str = "ids") -> DataFrame:
    """Add or replace ``decoded``, the text decoded from ``ids_col``. A null array decodes to an empty string.

    Control, unknown and null IDs are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    decode_batch = partial(_decode, vocabulary=Vocabulary(model_path))
    decoded = with_computed_columns(
        df, F.coalesce(ids_col, F.array()), decode_batch, "decoded binary"
    )
    return decoded.withColumn(
        "decoded", F.make_valid_utf8(F.col("decoded").cast("string"))
    )


def _split_distinct_chunks(
    texts: Texts, vocabulary: Vocabulary
) -> tuple[Texts, np.ndarray, np.ndarray]:
    """Return the distinct chunks, their IDs in order of occurrence, and each text's bounds in that ID array."""
    needs_space = (np.diff(texts.bounds) > 0) & vocabulary.adds_space
    data = np.insert(texts.data, texts.bounds[:-1][needs_space], ord(" "))
    bounds = texts.bounds + lengths_to_bounds(needs_space)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.glued.ravel()[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[bounds] = True
    chunk_bounds = np.flatnonzero(is_boundary)
    encoded = Texts(data, chunk_bounds).column().dictionary_encode()
    return (
        Texts.of(encoded.dictionary),
        encoded.indices.to_numpy(),
        np.searchsorted(chunk_bounds, bounds),
    )


def _encode(texts: Texts, vocabulary: Vocabulary, n_best: int) -> dict:
    distinct_chunks, chunk_ids, bounds = _split_distinct_chunks(texts, vocabulary)
    lattice = Lattice(vocabulary, distinct_chunks)
    n_ids = np.diff(lattice.bounds)[chunk_ids]
    ids = lattice.ids[concat_ranges(lattice.bounds[chunk_ids], n_ids)]
    id_bounds = lengths_to_bounds(n_ids)
    scores = sums(lattice.scores[chunk_ids], bounds)
    margins = lattice.margins[chunk_ids]

    def find_alternatives(start: int, end: int, score: int) -> list[dict]:
        lowest_margin_idx = (
            start + np.argsort(margins[start:end], kind="stable")[: n_best - 1]
        )
        candidates = np.sort(lowest_margin_idx[margins[lowest_margin_idx] < MAX_MARGIN])
        if not len(candidates):
            return []
        spans = (id_bounds[candidates[:, None] + [0, 1]] - id_bounds[start]).tolist()
        (best_score, best_path), *other_paths = islice(
            lattice.paths(chunk_ids[candidates].tolist()), n_best
        )
        return [
            {
                "score": (score - best_score + path_score) / SCORE_UNIT,
                "edits": [
                    (*span, new)
                    for span, new, old in zip(spans, path, best_path)
                    if new != old
                ],
            }
            for path_score, path in other_paths
        ]

    alternatives = list(
        map(
            find_alternatives,
            bounds[:-1].tolist(),
            bounds[1:].tolist(),
            scores.tolist(),
        )
    )
    return {
        "ids": lists(ids, id_bounds[bounds]),
        "score": scores / SCORE_UNIT,
        "alternatives": alternatives,
    }


def _decode(column: pa.ListArray, vocabulary: Vocabulary) -> dict:
    surfaces = vocabulary.surfaces
    ids = column.flatten().fill_null(-1).to_numpy().clip(-1, len(surfaces))
    lengths = np.append(np.diff(surfaces.bounds), 0)[ids]
    data = surfaces.data[concat_ranges(surfaces.bounds[ids], lengths)]
    bounds = lengths_to_bounds(lengths)[
        lengths_to_bounds(column.value_lengths().to_numpy())
    ]
    strip_space = (
        (np.diff(bounds) > 0)
        & (np.append(data, np.uint8(0))[bounds[:-1]] == ord(" "))
        & vocabulary.adds_space
    )
    return {
        "decoded": Texts(
            np.delete(data, bounds[:-1][strip_space]),
            bounds - lengths_to_bounds(strip_space),
        ).column()
    }

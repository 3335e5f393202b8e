from functools import cache

import pytest
import sentencepiece
from pyspark.sql import functions as F

from reelwise.llm import queries, segmentation
from reelwise.llm.lattice import SCORE_UNIT, Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    prose,
    load_document_texts,
    table,
)
from tests.support import rows

SHORT_TEXTS = [
    "a",
    "the",
    "hello world",
    "unbelievable results!",
    "aaaaaa aaaaaa",
    "  two\n",
    "日本語 𝔘",
    "né né né",
]


@pytest.fixture(scope="module")
def model_path():
    return queries.tokenizer_file(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


def enumerate_segmentations(processor, text):
    @cache
    def segment(suffix):
        if not suffix:
            return [()]
        ids = {
            length: processor.piece_to_id(suffix[:length])
            for length in range(1, len(suffix) + 1)
        }
        heads = {
            length: (piece_id,)
            for length, piece_id in ids.items()
            if piece_id != processor.unk_id()
        }
        heads.setdefault(
            1,
            tuple(
                processor.piece_to_id(f"<0x{value:02X}>")
                for value in suffix[0].encode()
            ),
        )
        return [
            head + tail
            for length, head in heads.items()
            for tail in segment(suffix[length:])
        ]

    return segment(processor.normalize(text))


def collect_segmentations(encoded_df):
    alternative_ids = F.transform(
        "alternatives", lambda alternative: segmentation.alternative_ids(alternative)
    )
    return collect_by_id(encoded_df.withColumn("others", alternative_ids))


@pytest.mark.parametrize("n_best", [1, 3, 12])
def test_n_best_segmentations_match_brute_force(spark, model_path, library, n_best):
    piece_scores = Vocabulary(model_path).scores
    results = collect_segmentations(
        segmentation.encode(create_documents_df(spark, SHORT_TEXTS), model_path, n_best)
    )
    for doc_id, text in enumerate(SHORT_TEXTS):
        row = results[doc_id]
        score_by_path = {
            ids: piece_scores[list(ids)].sum() / SCORE_UNIT
            for ids in enumerate_segmentations(library, text)
        }
        paths = [tuple(ids) for ids in [row["ids"], *row["others"]]]
        actual_scores = [
            row["score"],
            *(alternative["score"] for alternative in row["alternatives"]),
        ]
        assert (
            actual_scores
            == sorted(score_by_path.values(), reverse=True)[:n_best]
            == [score_by_path[path] for path in paths]
        )
        assert len(set(paths)) == len(paths)


def test_every_segmentation_decodes_to_original_text(
    spark, model_path, library, small_data
):
    texts = [
        *EDGE_CASE_TEXTS,
        *load_document_texts(small_data).values(),
        prose(350_000, 1),
    ]
    results = collect_segmentations(
        segmentation.decode(
            segmentation.encode(create_documents_df(spark, texts), model_path),
            model_path,
        )
    )
    for doc_id, text in enumerate(texts):
        row = results[doc_id]
        assert {row["decoded"], *map(library.decode, [row["ids"], *row["others"]])} == {
            text or ""
        }
    bpe_token_count = sum(len(library.encode(text or "")) for text in texts)
    assert sum(len(row["ids"]) for row in results.values()) < 1.03 * bpe_token_count


def test_encoding_is_independent_of_other_rows_in_batch(spark, model_path):
    texts = ["aaaaaa aaaaaa aaaaaa aaaaaa aaaaaa", prose(50, 1)]
    base_df, extended_df = (
        create_documents_df(spark, batch).coalesce(1)
        for batch in (texts, texts + SHORT_TEXTS)
    )
    assert (
        rows(segmentation.encode(base_df, model_path))
        == rows(segmentation.encode(extended_df, model_path))[:2]
    )


def test_decode_handles_null_special_and_invalid_ids(spark, model_path, library):
    word_id = library.piece_to_id("▁word")
    byte_id = library.piece_to_id("<0xC3>")
    input_rows = [
        (0, None),
        (1, []),
        (2, [1, word_id, None, -7, 10**6, 2]),
        (3, [byte_id]),
    ]
    decoded_df = segmentation.decode(
        spark.createDataFrame(input_rows, "doc_id long, ids array<int>"), model_path
    )
    assert rows(decoded_df, "doc_id", "decoded") == [
        (0, ""),
        (1, ""),
        (2, "word"),
        (3, "\ufffd"),
    ]


def test_handles_null_rows_and_empty_input(spark, model_path):
    docs_df = table(
        spark, [(None, None, "x")] * 2, "doc_id long, text string, ids string"
    )
    assert (
        rows(segmentation.encode(docs_df, model_path), "ids", "score", "alternatives")
        == [([], 0.0, [])] * 2
    )
    assert (
        queries.segment_documents(create_documents_df(spark, []), model_path).collect()
        == []
    )

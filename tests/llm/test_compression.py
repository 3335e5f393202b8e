import base64
import random
import re
import string
from collections import Counter

import pytest
import zstandard
from pyspark.sql import functions as F

from reelwise.llm import queries
from reelwise.llm.compression import with_peer_verdicts, with_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    prose,
    stored,
    load_document_texts,
    table,
)
from tests.support import rows

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_reference_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbols = re.findall(r"[#*$%&|<>]", text)
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark, small_data):
    texts = [
        *load_document_texts(small_data).values(),
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "a\na\r\n \n \na",
        prose(400_000, 1),
    ]
    actual = rows(
        with_quality(create_documents_df(spark, texts)), "doc_id", *COUNT_COLUMNS
    )
    assert actual == [
        (doc_id, *compute_reference_counts(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def test_ratio_thresholds_reject_repetitive_and_incompressible_text(spark):
    noise = base64.b64encode(random.Random(1).randbytes(3072)).decode()
    cases = {
        prose(25, 1): "ok",
        prose(20_000, 2): "ok",
        prose(300, 3) * 12: "repetitive",
        noise: "incompressible",
        "buy now " * 700 + noise: "repetitive",
        "": "empty",
    }
    actual = collect_by_id(with_quality(create_documents_df(spark, cases)))
    assert [row["verdict"] for _, row in sorted(actual.items())] == list(cases.values())
    assert actual[3]["ratio"] == pytest.approx(
        len(zstandard.compress(noise.encode(), 3)) / len(noise)
    )
    assert (
        actual[2]["repetitive_share"] == 0
    ), "only the whole text shows a repeat longer than a chunk"
    assert 0.25 < actual[4]["ratio"] < 0.5, "only the chunks show parts that cancel out"


def test_keeps_high_quality_sample_documents_that_pass_base_rules(spark, medium_data):
    actual = collect_by_id(queries.compression_quality(spark, medium_data))
    high_quality_rows = [
        actual[row["doc_id"]] for row in stored(medium_data, "labels") if row["quality"]
    ]
    assert all(row["kept"] != row["base_failed"] for row in high_quality_rows)
    assert any(row["verdict"] == "repetitive" for row in actual.values())
    for row in actual.values():
        assert row["base_failed"] == (
            row["n_words"] < 20 or 100 * row["n_repeat_words"] > 30 * row["n_words"]
        )


def test_rejects_low_quality_sample_documents_that_pass_base_rules(spark, large_data):
    actual = collect_by_id(queries.compression_quality(spark, large_data))
    labelled_rows = [
        (row["quality"], actual[row["doc_id"]]) for row in stored(large_data, "labels")
    ]
    rejected_counts = Counter(
        quality
        for quality, row in labelled_rows
        if not row["base_failed"] and not row["kept"]
    )
    assert rejected_counts[0] >= 100 and rejected_counts[1] == 0


def test_peer_comparison_rejects_outliers_within_global_thresholds(spark, tiny_tasks):
    # Synthetic low-quality text: prose with symbols after every word, and words made of random letters.
    rng = random.Random(1)
    padded_text = prose(900, 99).replace(" ", "*** ### ")[:4500]
    random_text = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(9000)
    )
    cases = [(prose(750, seed), "a", "ok") for seed in range(40)] + [
        (prose(9000, 1), "a", "ok")
    ]
    cases += [
        (random_text[:4500], "a", "incompressible"),
        (random_text, "a", "incompressible"),
    ]
    cases += [(padded_text, "a", "repetitive")] * 100 + [
        (f"{padded_text} {i}", "a", "repetitive") for i in range(100)
    ]
    cases += [(random_text, "b", "ok"), (random_text, None, "ok")]
    quality_df = with_quality(
        table(spark, cases, "text string, lang string, expected string")
    )
    assert set(rows(quality_df, "verdict")) == {("ok",)}
    peer_verdicts_df = with_peer_verdicts(quality_df, F.col("lang"))
    assert rows(peer_verdicts_df, "expected", "verdict") == sorted(
        (expected, expected) for *_, expected in cases
    )


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS * 2])
def test_verdicts_are_unchanged_without_peers(spark, texts):
    quality_df = with_quality(create_documents_df(spark, texts))
    peer_verdicts_df = with_peer_verdicts(quality_df, F.lit("a"))
    assert peer_verdicts_df.columns == quality_df.columns and collect_by_id(
        peer_verdicts_df
    ) == collect_by_id(quality_df)


def test_handles_nulls_column_name_collisions_and_empty_input(spark):
    docs_df = table(
        spark,
        [(None, None, "x", "y")] * 2,
        "doc_id long, text string, VERDICT string, a.b string",
    )
    assert (
        rows(with_quality(docs_df), "doc_id", "`a.b`", "verdict", "ratio")
        == [(None, "y", "empty", None)] * 2
    )
    assert with_quality(create_documents_df(spark, [])).collect() == []

import hashlib
import random

import numpy as np
import pytest

from reelwise.llm import exchange, queries, repeats
from reelwise.llm.difference_cover import SuffixSorter, sort_keys
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    prose,
    load_document_texts,
    table,
)


def assert_spans_match_reference(spark, texts, window):
    results = collect_by_id(repeats.with_repeats(table(spark, texts.items()), window))
    spans = {
        doc_id: [(span["start"], span["end"]) for span in row["repeats"]]
        for doc_id, row in results.items()
    }
    assert spans == {
        doc_id: plain.find_true_runs(mask)
        for doc_id, mask in plain.mark_repeated_bytes(texts, window).items()
    }


def test_sample_corpus_matches_brute_force(spark, small_data):
    texts = load_document_texts(small_data)
    results = collect_by_id(queries.repeated_substrings(spark, small_data))
    assert results.keys() == texts.keys() and any(
        0 < row["n_removed"] < row["n_bytes"] for row in results.values()
    )
    for doc_id, mask in plain.mark_repeated_bytes(texts).items():
        retained_bytes = bytes(
            value
            for value, is_repeated in zip(texts[doc_id].encode(), mask)
            if not is_repeated
        )
        expected = (
            doc_id,
            len(mask),
            sum(mask),
            len(plain.find_true_runs(mask)),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        assert tuple(results[doc_id].values()) == expected


def test_frequent_periodic_and_boundary_length_repeats_across_buckets(
    spark, tiny_tasks
):
    passage = prose(60, 1, syllables="ta ke mo")
    long_text = prose(400, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        "ab" * 700,
        "x" * 100,
        long_text,
        long_text[:900] + "!" + long_text[900:],
        long_text,
    ]
    texts += [
        f"<{passage[:99]}>",
        f"[{passage[:99]}]",
        f"({passage[:100]})",
        passage[:100],
        passage[:50],
        passage[50:],
    ]
    texts += [f"{prose(9, seed)} {passage} {prose(9, -seed)}" for seed in range(10, 35)]
    doc_ids = random.Random(3).sample(range(-(2**62), 2**62 - 1), len(texts))
    assert_spans_match_reference(spark, dict(zip(doc_ids, texts)), 100)


@pytest.mark.parametrize("window", [1, 14])
def test_small_windows_match_reference_on_binary_alphabet(spark, tiny_tasks, window):
    rng = random.Random(window)
    assert_spans_match_reference(
        spark,
        {i: "".join(rng.choices("ab", k=rng.randint(0, 150))) for i in range(50)},
        window,
    )


def test_suffixes_are_sorted_across_buckets(spark, tiny_tasks):
    rng = np.random.default_rng(1)
    stride = 900
    depth = 40
    strings = [
        1 + (rng.random(length) < 0.06).astype(np.int64)
        for length in (1, 2, 3, 4, 598, 599, 600, 800)
    ]
    blocks_df = table(
        spark, enumerate(map(exchange.pack, strings)), "key long, symbols binary"
    )
    with exchange.create_large_value_scratch(spark) as scratch:
        visited_df = SuffixSorter(
            scratch, exchange.ShuffleRouter(spark, len(strings)), stride, wave=2000
        ).visit_in_order(
            blocks_df,
            sum(map(len, strings)),
            depth,
            lambda string: [np.arange(len(string))],
            lambda columns: exchange.parcels(0 * columns[0], columns[0]),
        )
        buckets = [
            exchange.unpack(bytes(row.payload))[0] for row in visited_df.collect()
        ]
    prefixes = sorted(
        [list(strings[pos // stride][pos % stride :][:depth]) for pos in bucket]
        for bucket in buckets
    )
    ordered_prefixes = sum(
        sorted(prefixes, key=lambda bucket: (bucket[0], bucket[-1])), []
    )
    assert ordered_prefixes == sorted(
        list(string[pos : pos + depth])
        for string in strings
        for pos in range(len(string))
    )
    assert max(map(len, buckets)) < len(ordered_prefixes) / 3


def test_sort_keys_match_lexsort_for_large_values():
    columns = np.random.default_rng(2).choice([0, 5, 2**61, 2**62], (3, 200))
    assert np.array_equal(
        np.argsort(sort_keys(columns), kind="stable"), np.lexsort(columns[::-1])
    )


def test_remove_repeats_respects_utf8_boundaries_and_handles_nulls_and_duplicates(
    spark,
):
    shared_text = prose(30, 4)
    input_rows = [
        (1, f"{shared_text}é", "a"),
        (2, f"one {shared_text}è two", "b"),
        (3, shared_text, "c"),
        (4, None, None),
        (5, "", "e"),
    ]
    input_rows += [
        input_rows[0],
        (None, shared_text, "f"),
        (6, "lesser", "g"),
        (6, "more", "h"),
    ]
    results = collect_by_id(
        repeats.remove_repeats(
            table(spark, input_rows, "doc_id long, text string, start string")
        )
    )
    assert {doc_id: (row["text"], row["start"]) for doc_id, row in results.items()} == {
        1: (f"{shared_text}é", "a"),
        2: ("one  two", "b"),
        4: (None, None),
        5: ("", "e"),
        6: ("more", "h"),
        None: (shared_text, "f"),
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        repeats.with_repeats(
            create_documents_df(spark, []).selectExpr("*", "1 AS repeats")
        ).collect()
        == []
    )

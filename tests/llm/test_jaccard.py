import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelwise.llm import jaccard, queries
from reelwise.llm.divide_skip import InvertedIndex
from reelwise.llm.texts import lengths_to_bounds
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    prose,
    load_document_texts,
    table,
    words,
)
from tests.support import rows

TOKEN_SETS = st.sets(st.integers(0, 12), min_size=1)


def apply_random_edits(original, n_edits, rng):
    edited = list(original)
    for position in rng.sample(range(len(edited)), n_edits):
        edited[position] = rng.choice("vwxyz")
    return edited


def make_near_duplicate_corpus():
    """Build a near-duplicate cluster, a transitive chain with disjoint ends, texts sharing a footer, and edge cases."""
    rng = random.Random(5)
    original = words(90, 1)
    chain = words(300, 2)
    footer = prose(40, 3)
    texts = [
        " ".join(apply_random_edits(original, rng.randint(0, 4), rng))
        for _ in range(120)
    ]
    texts += [" ".join(chain[start : start + 70]) for start in range(0, 230, 6)]
    texts += [f"{prose(rng.randint(1, 12), seed)} {footer}" for seed in range(100, 140)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two  WORDS",
        "two\twords",
        "two words more",
        "É",
        "é",
    ]
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


def assert_groups_match_reference(groups_df, texts, **options):
    labels = plain.components(texts, **options)
    width = options.get("width", 5)
    expected = sorted(
        (doc_id, len(plain.shingles(text, width)), labels[doc_id])
        for doc_id, text in texts.items()
    )
    assert rows(groups_df, "doc_id", "n_shingles", "component_id") == expected


@given(
    st.lists(st.tuples(TOKEN_SETS, st.booleans()), min_size=1, max_size=25),
    TOKEN_SETS,
    st.integers(1, 8),
)
def test_divide_skip_matches_linear_scan(entries, query, threshold):
    token_sets, candidate_mask = zip(*entries)
    index = InvertedIndex(
        np.concatenate([list(tokens) for tokens in token_sets]),
        lengths_to_bounds([len(tokens) for tokens in token_sets]),
    )
    overlaps = [
        (set_id, len(tokens & query))
        for set_id, tokens in enumerate(token_sets)
        if candidate_mask[set_id]
    ]
    actual = index.search(np.array(list(query)), threshold, np.array(candidate_mask))
    assert list(actual) == [
        (set_id, overlap) for set_id, overlap in overlaps if overlap >= threshold
    ]


def test_divide_skip_handles_long_queries():
    rng = np.random.default_rng(4)
    membership = rng.random((300, 400)) < rng.random((300, 1))
    index = InvertedIndex(
        np.nonzero(membership)[1], lengths_to_bounds(membership.sum(axis=1))
    )
    actual = index.search(np.arange(400), 300, np.ones(300, bool))
    assert list(actual) == [
        (set_id, overlap)
        for set_id, overlap in enumerate(membership.sum(axis=1))
        if overlap >= 300
    ]


def test_sample_corpus_matches_brute_force(spark, small_data):
    assert_groups_match_reference(
        queries.jaccard_groups(spark, small_data), load_document_texts(small_data)
    )


def test_groups_near_duplicates_across_shards(spark, tiny_tasks):
    texts = make_near_duplicate_corpus()
    assert_groups_match_reference(
        jaccard.near_duplicate_groups(table(spark, texts.items())), texts
    )


def test_returns_all_similar_pairs_of_distinct_shingle_sets(spark, tiny_tasks):
    texts = make_near_duplicate_corpus()
    pairs_df, classes_df = jaccard.similar_pairs(
        table(spark, texts.items()), width=3, percent=60
    )
    representatives = {
        class_id: texts[class_id]
        for _, class_id in rows(classes_df, "doc_id", "class_id")
    }
    assert rows(pairs_df) == sorted(
        (*pair, *sizes)
        for pair, sizes in plain.find_similar_pairs(representatives, 3, 60).items()
    )
    for doc_id, class_id in rows(classes_df, "doc_id", "class_id"):
        assert plain.shingles(texts[doc_id], 3) == plain.shingles(texts[class_id], 3)


def test_deduplication_uses_inclusive_threshold_and_handles_edge_cases(spark):
    first = list("abcdefgh")
    second = list("ijklmnopqrs")
    texts = [" ".join(tokens) for tokens in (first, first[:7], second, second[:9])]
    input_rows = [
        (doc_id, text, "x")
        for doc_id, text in enumerate([*texts, None, None, prose(30_000, 1)])
    ]
    docs_df = table(
        spark,
        [*input_rows, input_rows[0], (None, texts[2], None)],
        "doc_id long, text string, component_id string",
    )
    assert collect_by_id(jaccard.drop_near_duplicates(docs_df)).keys() == {
        0,
        2,
        3,
        4,
        5,
        6,
        None,
    }


def test_handles_empty_input(spark):
    assert jaccard.near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_zero_threshold_raises_value_error(spark):
    with pytest.raises(ValueError):
        jaccard.near_duplicate_groups(create_documents_df(spark, []), percent=0)

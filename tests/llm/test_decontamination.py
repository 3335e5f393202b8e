import hashlib

from reelwise.llm import decontamination, queries
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    prose,
    stored,
    load_document_texts,
    table,
    words,
)
from tests.support import rows

ITEMS_SCHEMA = "item_id long, text string"


def test_sample_corpus_matches_brute_force(spark, medium_data):
    items = [(row["item_id"], row["text"]) for row in stored(medium_data, "benchmark")]
    actual = collect_by_id(
        queries.benchmark_contamination(spark, medium_data).drop("hits")
    )
    assert any(row["contaminated"] for row in actual.values())
    for doc_id, (hit_mask, matched_ids) in plain.find_contamination(
        load_document_texts(medium_data), items
    ).items():
        digest = hashlib.sha256(",".join(matched_ids).encode()).hexdigest()
        expected = (
            doc_id,
            len(hit_mask),
            sum(hit_mask),
            len(matched_ids),
            digest,
            any(hit_mask) and 20 * sum(hit_mask) >= len(hit_mask),
        )
        assert tuple(actual[doc_id].values()) == expected


def test_matches_short_edge_case_and_overlapping_items_across_blocks(spark, tiny_tasks):
    items = [(seed, prose(40, seed)) for seed in range(40)]
    items += [
        (100, "One"),
        (101, "la " * 30),
        (102, None),
        (103, "?!"),
        (None, "no id"),
        items[3],
        (9, "cödé\u00a0文字"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "la, " * 12,
        "LA-" * 5000,
        "it has no id",
        "no",
        "id",
        prose(20_000, 77),
    ]
    texts += [
        f"{prose(5, -n)} {', '.join(words(40, n)[3 : 3 + n]).upper()} {prose(20, n + 1)}"
        for n in range(10, 30)
    ]
    texts += [" ".join(words(40, n)[3 : 3 + n]) for n in (12, 13)]
    actual = collect_by_id(
        decontamination.with_contamination(
            create_documents_df(spark, texts), table(spark, items, ITEMS_SCHEMA)
        )
    )
    for doc_id, (hit_mask, matched_ids) in plain.find_contamination(
        dict(enumerate(texts)), items
    ).items():
        row = actual[doc_id]
        assert [
            (span["start"], span["end"]) for span in row["hits"]
        ] == plain.find_true_runs(hit_mask)
        assert (row["n_words"], row["n_hit"], row["items"]) == (
            len(hit_mask),
            sum(hit_mask),
            matched_ids,
        )


def test_longest_matches_report_first_occurrence(spark):
    docs_df = table(
        spark, [(7, "a b c d x"), (3, "z a b c y c d e"), (5, "c d e"), (8, None)]
    )
    matches_df = decontamination.find_longest_matches(
        docs_df, table(spark, [(1, "a b c d e"), (2, "q r")], ITEMS_SCHEMA), min_words=2
    )
    assert rows(matches_df) == [
        ("1", 0, 4, 7, 0),
        ("1", 1, 3, 7, 1),
        ("1", 2, 3, 3, 5),
        ("1", 3, 2, 3, 6),
    ]


def test_drops_documents_at_five_percent_overlap_and_preserves_columns(spark):
    input_rows = [
        (1, "secret" + " w" * 19, "a"),
        (None, "secret" + " w" * 20, "b"),
        (2, None, "c"),
        (2, None, "c"),
    ]
    docs_df = table(spark, input_rows, "doc_id long, text string, items string")
    assert (
        rows(
            decontamination.decontaminate(
                docs_df, table(spark, [(1, "Secret")], ITEMS_SCHEMA)
            )
        )
        == input_rows[1:]
    )


def test_handles_empty_input(spark):
    empty_items_df = table(spark, [], ITEMS_SCHEMA)
    result_df = decontamination.with_contamination(
        create_documents_df(spark, ["a b"]).selectExpr("*", "1 AS n_hit"),
        empty_items_df,
    )
    assert rows(result_df, "n_words", "n_hit", "items", "contaminated") == [
        (2, 0, [], False)
    ]
    assert (
        decontamination.decontaminate(
            create_documents_df(spark, []), table(spark, [(1, "a")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert (
        decontamination.find_longest_matches(
            create_documents_df(spark, ["a b"]), empty_items_df
        ).collect()
        == []
    )

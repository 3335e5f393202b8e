from threading import Event, Thread

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reelwise.cluster.scratch import materialize
from tests.llm.corpora import collect_by_id, prose, table
from tests.support import rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = prose(30, 1)


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_each_cleaning_stage_drops_or_trims_expected_documents(spark, folder):
    original, passage = prose(200, 2), prose(60, 3)
    texts = {
        0: original,
        1: None,
        2: "123 456",
        3: f"{original} ba",
        4: f"{prose(100, 4)}; {passage}",
        5: f"{prose(100, 5)}!{passage}",
        6: f"{prose(100, 6)} {QUESTION}",
        7: prose(40_000, 7),
        None: prose(50, 8),
    }
    input_rows = [
        (doc_id, text, "xx" if doc_id else None, None, None)
        for doc_id, text in texts.items()
    ]
    docs_df, ids_by_stage = (
        table(spark, input_rows + input_rows[:1], DOCUMENTS_SCHEMA).selectExpr(
            "*", "1 AS accepted", "2 AS row"
        ),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.columns == list(corpus_pipeline.COLUMNS)
        ids_by_stage.append({row.doc_id for row in docs_df.collect()})
    assert ids_by_stage == [
        {0, 3, 4, 5, 6, 7, None},
        {0, 4, 5, 6, 7, None},
        {0, 4, 5, 6, 7, None},
        {0, 4, 5, 7, None},
    ]
    cleaned_docs = collect_by_id(docs_df)
    assert [cleaned_docs[doc_id]["text"] for doc_id in (0, 4, 5)] == [
        texts[0],
        texts[4],
        f"{prose(100, 5)}!",
    ]
    assert cleaned_docs[5]["n_chars"] == len(cleaned_docs[5]["text"])


def test_pipeline_tokenizes_sample_corpus(spark, small_data):
    results = collect_by_id(corpus_pipeline.run(spark, small_data))
    assert 140 < len(results) < 195 and all(
        row["round_trip"] and row["n_pieces"] for row in results.values()
    )


def test_results_are_unchanged_after_shuffle_output_loss(spark, small_data):
    """Simulate executor loss by repeatedly unregistering all shuffle output."""
    expected = rows(corpus_pipeline.run(spark, small_data))
    finished = Event()
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    executor_id = spark.sparkContext._jsc.sc().env().executorId()

    def drop_shuffle_output():
        while not finished.wait(0.9):
            tracker.removeOutputsOnExecutor(executor_id)

    Thread(target=drop_shuffle_output).start()
    try:
        assert rows(corpus_pipeline.run(spark, small_data)) == expected
    finally:
        finished.set()


def test_empty_corpus_returns_no_rows(spark, folder):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []

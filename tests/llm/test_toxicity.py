import random
import zlib

import numpy as np
import pytest

from reelwise.llm import queries
from reelwise.llm.toxicity import NoisyOrModel, train_toxicity_model, with_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    prose,
    stored,
    table,
)
from tests.support import rows

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic placeholders for toxic words.
TOXIC_WORDS = ["zxqv", "wrrk", "vvyx"]
# Synthetic toxic text with 5,000 distinct benign words and one toxic word.
LONG_TOXIC_TEXT = (
    " ".join(f"w{i}" + "." * (i % 10 == 9) for i in range(5000)) + " zxqv!"
)


def planted(n_docs):
    """Return eight-sentence texts, their labels, and the toxic sentence injected into every fourth text."""
    rng = random.Random(1)
    texts = []
    toxic_sentences = {}
    for doc_id in range(n_docs):
        sentences = [f"{prose(8, rng.random())}." for _ in range(8)]
        if doc_id % 4 == 0:
            toxic_sentences[doc_id] = sentences[rng.randrange(8)] = (
                f"{prose(4, doc_id)} {rng.choice(TOXIC_WORDS)}!"
            )
        texts.append(" ".join(sentences))
    return (
        texts,
        [(doc_id, int(doc_id in toxic_sentences)) for doc_id in range(n_docs)],
        toxic_sentences,
    )


@pytest.fixture(scope="module")
def model(spark):
    texts, labels, _ = planted(400)
    dirty_labels = [(None, 1), (1, None), labels[0], (10**6, 1)]
    return train_toxicity_model(
        create_documents_df(spark, texts),
        table(spark, labels[:300] + dirty_labels, LABELS_SCHEMA),
    )


def test_model_trained_on_document_labels_locates_toxic_sentences(spark, model):
    texts, _, toxic_sentences = planted(400)
    for doc_id, row in collect_by_id(
        with_toxicity(create_documents_df(spark, texts).filter("doc_id >= 300"), model)
    ).items():
        assert (row["score"] >= 0.3) == (doc_id in toxic_sentences)
        assert [span["sentence"] for span in row["offending"]] == (
            [toxic_sentences[doc_id]] if doc_id in toxic_sentences else []
        )
        for span in row["offending"]:
            assert (
                texts[doc_id].encode()[span["start"] : span["end"]].decode().strip()
                == span["sentence"]
            )


def test_sentence_scores_combine_by_noisy_or(spark, model):
    zero_weight_model = NoisyOrModel(
        model.cues, np.zeros(len(model.cues)), bias=0.0, leak=np.log(1 / 9)
    )
    scored_df = with_toxicity(
        create_documents_df(spark, ["", "zxqv wrrk", "zxqv. 1.5 wrrk\nvvyx"]),
        zero_weight_model,
    )
    assert [score for _, score in rows(scored_df, "doc_id", "score")] == pytest.approx(
        [0.1, 1 - 0.9 / 2, 1 - 0.9 / 8]
    )


def test_held_out_recall_and_false_positive_rate_on_sample_corpus(spark, medium_data):
    results = collect_by_id(queries.toxicity_scores(spark, medium_data))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in results.items()
    )
    labelled = [
        (row["toxic"], results[row["doc_id"]]) for row in stored(medium_data, "labels")
    ]
    held_out = [(toxic, row["predicted"]) for toxic, row in labelled if row["held_out"]]
    y_true, y_pred = np.array(held_out, bool).T
    assert y_pred[y_true].mean() >= 0.6 and y_pred[~y_true].mean() <= 0.05


def test_model_fits_labels_with_low_max_examples(spark, tiny_tasks):
    texts, labels, _ = planted(400)
    low_memory_model = train_toxicity_model(
        create_documents_df(spark, texts),
        table(spark, labels, LABELS_SCHEMA),
        max_examples=300,
    )
    assert (
        rows(
            with_toxicity(
                create_documents_df(spark, texts), low_memory_model
            ).selectExpr("doc_id", "int(score >= 0.3)")
        )
        == labels
    )


def train_with_toxic_texts(spark, toxic_texts, **train_kwargs):
    """Train a model on the first 300 synthetic texts plus ``toxic_texts``, which are labelled toxic."""
    texts, labels, _ = planted(300)
    labels += [(300 + i, 1) for i in range(len(toxic_texts))]
    return train_toxicity_model(
        create_documents_df(spark, texts + toxic_texts),
        table(spark, labels, LABELS_SCHEMA),
        **train_kwargs,
    )


def assert_detects_held_out_toxicity(spark, model):
    texts, labels, _ = planted(400)
    scored_df = with_toxicity(
        create_documents_df(spark, texts).filter("doc_id >= 300"), model
    )
    assert rows(scored_df.selectExpr("doc_id", "int(score >= 0.3)")) == labels[300:]


def assert_same_model(actual, expected):
    assert actual.cues.tolist() == expected.cues.tolist()
    assert [*actual.weights, actual.bias, actual.leak] == pytest.approx(
        [*expected.weights, expected.bias, expected.leak]
    )


def test_training_deduplicates_copies_of_long_toxic_text(spark):
    model_with_duplicates = train_with_toxic_texts(spark, [LONG_TOXIC_TEXT] * 300)
    assert_detects_held_out_toxicity(spark, model_with_duplicates)
    assert_same_model(
        model_with_duplicates, train_with_toxic_texts(spark, [LONG_TOXIC_TEXT])
    )


def test_features_from_near_duplicates_do_not_displace_toxic_words(spark):
    assert_detects_held_out_toxicity(
        spark,
        train_with_toxic_texts(spark, [f"{LONG_TOXIC_TEXT} {i}" for i in range(60)]),
    )


def test_training_uses_all_texts_when_max_examples_is_exceeded(spark, tiny_tasks):
    # A synthetic toxic word that appears in only a few texts.
    rare_word_texts = [f"{prose(4, seed)} qqjx!" for seed in range(5)]
    distributed_model = train_with_toxic_texts(spark, rare_word_texts, max_examples=20)
    assert_same_model(distributed_model, train_with_toxic_texts(spark, rare_word_texts))
    assert (
        with_toxicity(create_documents_df(spark, ["qqjx"]), distributed_model).first()[
            "score"
        ]
        >= 0.3
    )


def test_scores_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, model):
    input_rows = [(None, text, "x") for text in EDGE_CASE_TEXTS * 2] + [
        (1, "harmless. " * 300_000 + "ZXQV", "x")
    ]
    scored_df = with_toxicity(
        table(spark, input_rows, "doc_id long, text string, score string"), model
    )
    predictions_df = scored_df.selectExpr("doc_id", "score >= 0.3", "size(offending)")
    assert rows(predictions_df) == [(None, False, 0)] * 16 + [(1, True, 1)]


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1), (1, 0)]])
def test_too_few_labels_produce_constant_model(spark, labels):
    docs_df = create_documents_df(spark, ["a b", None])
    constant_model = train_toxicity_model(docs_df, table(spark, labels, LABELS_SCHEMA))
    assert (
        len(
            {
                score
                for (score,) in rows(with_toxicity(docs_df, constant_model), "score")
            }
        )
        == 1
    )
    assert with_toxicity(create_documents_df(spark, []), constant_model).collect() == []

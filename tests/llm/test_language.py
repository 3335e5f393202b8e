import pytest
from pyspark.sql import functions as F

from reelwise.llm import language, queries
from tests.llm.corpora import collect_by_id, prose, stored, table
from tests.support import rows

DOCUMENTS_SCHEMA = "doc_id long, text string, host string, declared string"
# Two synthetic languages, and a word that is equally frequent in both.
SYLLABLES = {"aa": "ba de fi go", "bb": "ka le mi nu"}
NEUTRAL = "so"


def sample(lang, seed, n_words=40):
    return prose(n_words, seed, syllables=SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        (f"{sample(lang, 1, 2000)}{f' {NEUTRAL}' * 200}", lang) for lang in SYLLABLES
    ]
    return language.train_trigram_model(
        table(
            spark,
            [*training_rows, ("zzz", None), (None, "aa")],
            "text string, lang string",
        )
    )


def run_language_identification(spark, model, input_rows):
    return language.identify_languages(
        table(spark, input_rows, DOCUMENTS_SCHEMA),
        model,
        F.col("host"),
        F.col("declared"),
    )


def test_holdout_predictions_match_labels(spark, medium_data):
    docs_df = queries.read_corpus_table(spark, medium_data, "documents")
    model = language.train_trigram_model(docs_df.filter("doc_id % 2 = 0"))
    result_df = language.identify_languages(
        docs_df.filter("doc_id % 2 = 1"), model, F.col("source")
    )
    assert (
        result_df.selectExpr("avg(int(accepted AND language = lang))").first()[0] > 0.98
    )


def test_classifies_all_sample_pages_and_documents(spark, small_data):
    result_df = queries.fused_languages(spark, small_data)
    assert result_df.count() == len(stored(small_data, "pages")) + len(
        stored(small_data, "documents")
    )
    assert (
        result_df.filter("page_id IS NOT NULL")
        .selectExpr("avg(int(language <=> declared))")
        .first()[0]
        > 0.95
    )


def test_host_and_declared_language_only_resolve_ambiguous_text(
    spark, model, tiny_tasks
):
    background_rows = [
        (None, sample("aa", seed), "one.site.first", "aa") for seed in range(60)
    ]
    background_rows += [
        (None, sample("bb", seed), "one.site.second", "bb") for seed in range(30)
    ]
    background_rows += [
        (None, sample("aa", seed), "two.other.second", None) for seed in range(6)
    ]
    cases = [
        (NEUTRAL, None, None, "aa"),
        (NEUTRAL, "one.site.second", None, "bb"),
        (NEUTRAL, "new.site.second", None, "bb"),
        (NEUTRAL, "new.unseen.second", None, "bb"),
        (NEUTRAL, "two.other.second", None, "aa"),
        (NEUTRAL, None, "bb", "bb"),
        (sample("aa", 99), "one.site.second", "bb", "aa"),
    ]
    input_rows = background_rows + [
        (doc_id, *case[:3]) for doc_id, case in enumerate(cases)
    ]
    actual = collect_by_id(
        run_language_identification(spark, model, input_rows).filter(
            "doc_id IS NOT NULL"
        )
    )
    assert [actual[doc_id]["language"] for doc_id in range(len(cases))] == [
        case[3] for case in cases
    ]
    assert actual[1]["confidence"] > actual[2]["confidence"] > actual[3]["confidence"]


def test_ignores_declared_language_shared_by_all_documents(spark, model):
    background_rows = [
        (None, sample(lang, seed), None, "bb")
        for lang, n in (("aa", 200), ("bb", 100))
        for seed in range(n)
    ]
    assert rows(
        run_language_identification(
            spark, model, [*background_rows, (1, NEUTRAL, None, "bb")]
        ).filter("doc_id = 1"),
        "language",
    ) == [("aa",)]


def test_rejects_unknown_languages_and_edge_case_texts(spark, model):
    texts = [None, "", "12 + 3", "совсем другой язык", sample("bb", 1, 500_000)]
    input_rows = [(None, text, "x", "y") for text in texts * 2]
    docs_df = table(
        spark, input_rows, "doc_id long, text string, language string, own string"
    )
    result_df = language.identify_languages(docs_df, model, F.lit(None))
    assert (
        rows(result_df, "language", "accepted", "own")
        == [("bb", True, "y")] * 2 + [("und", False, "y")] * 8
    )


def test_handles_empty_input(spark, model):
    assert run_language_identification(spark, model, []).collect() == []
    assert language.train_trigram_model(
        table(spark, [], "text string, lang string")
    ).languages == ["und"]


def test_reads_declared_language_from_root_element(spark):
    expected_by_html = {
        "<HTML class=a LANG='pt-BR'>": "pt",
        "<html xml:lang=de>": "de",
        '<html><p lang="fr">': None,
        None: None,
    }
    result_df = table(
        spark, [(html,) for html in expected_by_html], "html string"
    ).select("html", language.declared_language("html"))
    assert dict(rows(result_df)) == expected_by_html

"""Corpus pipeline: language filtering, near-duplicate and substring deduplication, decontamination, and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All but the last return the columns
of the ``documents`` table. See the operators' docstrings for how nulls, duplicates and other edge cases are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.cluster.scratch import Scratch
from reelwise.llm import decontamination, jaccard, language, queries, repeats

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that cannot be confidently classified as a corpus language, including those without letters.

    The model is trained on the ``lang`` labels. If no document is labeled, all documents are kept.
    """
    model = language.train_trigram_model(docs)
    if model.languages == [language.UNDETERMINED]:
        return docs.select(*COLUMNS)
    return language.drop_rejected(docs.select(*COLUMNS), model, F.col("source"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near-duplicates."""
    return jaccard.drop_near_duplicates(docs.select(*COLUMNS))


def remove_repeated_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings that duplicate earlier text, and drop documents that end up empty."""
    return repeats.remove_repeats(docs.select(*COLUMNS)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark in ``sf_dir``."""
    return decontamination.decontaminate(
        docs.select(*COLUMNS), queries.read_corpus_table(spark, sf_dir, "benchmark")
    )


def segment(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's best SentencePiece segmentations and whether its token ids decode back to its text."""
    return queries.segment_documents(docs, queries.tokenizer_file(queries.PIECE_MODEL))


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_text),
    ("decontamination", drop_contaminated),
    ("sentencepiece", segment),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            store = scratch.keep if stage_number == len(STAGES) else scratch.store
            previous_docs, docs = docs, store(stage(spark, docs, sf_dir))
            if stage_number > 1:
                scratch.free(previous_docs)
    return docs

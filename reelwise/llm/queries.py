"""Queries that run each operator with its standard settings on the Parquet tables in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwise.cluster.scratch import scratch_path
from reelwise.llm import (
    compression,
    decontamination,
    jaccard,
    language,
    page_diff,
    repeats,
    segmentation,
    token_files,
    toxicity,
    urls,
)
from reelwise.llm.rows import total_span_length, utf8

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id string, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
TOXICITY_THRESHOLD = 0.3

# Allow and block rules for crawled sites.
SITE_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table, selecting and casting the columns defined for it in ``SCHEMAS``."""
    columns = (
        F.col(field.name).cast(field.dataType)
        for field in StructType.fromDDL(SCHEMAS[table_name])
    )
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet").select(*columns)


def tokenizer_file(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document's length, word repetition, and compression ratio relative to its language and length."""
    scored = compression.with_quality(read_corpus_table(spark, data_dir, "documents"))
    scored = compression.with_peer_verdicts(scored, F.col("lang"))
    scored = scored.withColumn(
        "base_failed", F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    )
    return scored.selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ),
        "NOT base_failed AND verdict = 'ok' AS kept",
        *("verdict", "ratio", "repetitive_share", "incompressible_share"),
    )


def fused_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each page and document.

    A document's source is used as its host. Each row has either a ``doc_id`` or a ``page_id``.
    """
    docs, pages = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "pages")
    )
    metadata_cols = {
        "host": urls.extract_host(F.col("url")),
        "declared": language.declared_language(F.col("html")),
    }
    page_texts = (
        page_diff.with_markup_text(pages)
        .withColumns(metadata_cols)
        .select("page_id", "text", *metadata_cols)
    )
    combined = docs.selectExpr("doc_id", "text", "source AS host").unionByName(
        page_texts, allowMissingColumns=True
    )
    model = language.train_trigram_model(docs)
    host = F.nullif("host", F.lit(""))
    return language.identify_languages(
        combined, model, host, F.col("declared"), ["doc_id", "page_id", *metadata_cols]
    )


def nbest_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's four best SentencePiece segmentations, with a round-trip check of the best one."""
    return segment_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_file(PIECE_MODEL)
    )


def segment_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Segment each document and return ``(doc_id, n_pieces, ids, score, alternatives, round_trip)``."""
    encoded = segmentation.encode(
        docs.select("doc_id", "text"), model_path, verify=True
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_pieces",
        "ids",
        "score",
        "alternatives",
        "round_trip",
    )


def huffman_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each document's token IDs to Huffman-coded files, then read them back and return their checksums."""
    docs = read_corpus_table(spark, data_dir, "documents")
    path = scratch_path(spark, "tokens")
    tokens = token_files.tokenize(
        docs, tokenizer_file(WORD_TOKENIZER), END_ID, word_by_word=True
    )
    token_files.write_token_files(tokens, path)
    stored = token_files.read_token_files(spark, path)
    return stored.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32", "n_coded_bytes"
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group."""
    groups = jaccard.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.select("doc_id", "n_shingles", "component_id", "class_id")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = page_diff.extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_shared_lines"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule or pattern."""
    patterns = urls.create_rule_table(
        spark, [("block", pattern) for pattern in urls.UNWANTED_PATTERNS]
    )
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    classified = urls.classify_urls(
        pages, urls.create_rule_table(spark, SITE_RULES), patterns
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "pattern")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the amount, location and source items of the benchmark text in each document."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    annotated = decontamination.with_contamination(
        docs.select("doc_id", "text"), benchmark
    )
    item_exprs = (
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
    )
    return annotated.selectExpr(
        "doc_id", "n_words", "n_hit", *item_exprs, "contaminated", "hits"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences, holding out 25% of the labels from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = F.expr("crc32(string(doc_id)) % 4 <=> 2")
    scored = toxicity.with_toxicity(
        docs,
        toxicity.train_toxicity_model(docs, labels.filter(~held_out)),
        TOXICITY_THRESHOLD,
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "offending",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes in each document that duplicate earlier corpus text, and hash the remaining bytes."""
    return repeats.with_repeats(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.length(utf8()).cast("long").alias("n_bytes"),
        total_span_length("repeats").alias("n_removed"),
        F.expr("bigint(size(repeats)) AS n_spans"),
        F.sha2(repeats.remaining_bytes(), 256).alias("kept_sha256"),
    )

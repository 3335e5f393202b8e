"""Helpers for building and reading small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Ünï cödé\u00a0文字 🙂",
    "a\x00b\r\n\x0bc",
    "▁ <|endoftext|> <s>",
    "x" * 3000,
]


def words(count, seed, syllables="ba de fi go hu ka le mi no pu ré sü"):
    """Generate ``count`` random words of one to four syllables."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def prose(count, seed, **options):
    return " ".join(words(count, seed, **options))


def table(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame from ``rows`` with at most three partitions."""
    arrow_types = {
        "long": pa.int64(),
        "int": pa.int32(),
        "string": pa.string(),
        "binary": pa.binary(),
    }
    arrow_schema = pa.schema(
        [
            (name, arrow_types[type_name])
            for name, type_name in map(str.split, schema.split(", "))
        ]
    )
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        3
    )


def create_documents_df(spark, texts):
    return table(spark, enumerate(texts))


def collect_by_id(df, key="doc_id"):
    """Collect rows as dictionaries indexed by the ``key`` column, asserting that it is unique."""
    records = df.toArrow().to_pylist()
    assert len({row[key] for row in records}) == len(records)
    return {row[key]: row for row in records}


def stored(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def load_document_texts(data_dir):
    return {row["doc_id"]: row["text"] for row in stored(data_dir, "documents")}

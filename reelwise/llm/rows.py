"""Shared DataFrame helpers for computing columns from text and deduplicating documents by ID."""

from collections.abc import Callable, Iterator, Mapping
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from reelwise.cluster.joins import Lookup
from reelwise.cluster.memory import release_memory
from reelwise.llm.texts import BATCH_BYTES, Texts, split_by_size

Batches = Iterator[pa.RecordBatch]


def utf8(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    step: Callable[[pa.Array], Mapping],
    schema: str,
    limit: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``step`` to ``input_col``, a non-null binary or array column.

    ``step`` receives batches of up to ``limit`` bytes or elements; rows are never split. Other columns never leave the
    JVM, and existing columns with the same name as an output column are replaced.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(output_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(batch.type)
                else pc.binary_length
            )
            for row_slice in split_by_size(length_fn(batch).to_numpy(), limit):
                columns = step(batch[row_slice])
                arrays = [
                    pa.array(columns[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    @F.arrow_udf(output_schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from process_batches(batches)
        release_memory()

    temp_col = f"computed_{uuid4().hex}"
    computed = df.withColumn(temp_col, compute(input_col)).drop(*output_schema.names)
    # Unlike a projection, a generator blocks filter pushdown, which would evaluate the UDF a second time.
    return computed.select("*", F.inline(F.array(temp_col))).drop(temp_col)


def with_text_columns(
    df: DataFrame,
    step: Callable[[Texts], Mapping],
    schema: str,
    text_col: str = "text",
    limit: int = BATCH_BYTES,
) -> DataFrame:
    """Apply :func:`with_computed_columns` to a text column, passing whole texts to ``step`` with nulls as empty."""
    return with_computed_columns(
        df, utf8(text_col), lambda column: step(Texts.of(column)), schema, limit
    )


def map_batches(
    df: DataFrame, step: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``step`` with ``mapInArrow``, then release the worker's unused memory."""

    def process_partition(batches: Batches) -> Batches:
        yield from step(batches)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def slice_batches(
    batches: Batches, column: str = "text", limit: int = BATCH_BYTES
) -> Batches:
    """Split batches into row slices with up to ``limit`` bytes in the binary ``column``."""
    for batch in batches:
        for row_slice in split_by_size(
            pc.binary_length(batch[column]).to_numpy(), limit
        ):
            yield batch[row_slice]


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, for operators that match documents to each other by ID.

    Among rows that share an ID, one with the lexicographically greatest text is kept. Only those rows are shuffled.
    Rows with a null ID are all kept; they cannot be referenced, so they neither lose text nor cause removals elsewhere.
    """
    counts = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count()
    duplicate_ids = Lookup.stored(counts.where("count > 1").select("doc_id"))
    if not duplicate_ids.n_rows:
        return docs
    tiebreak_cols = [
        F.col(f"`{name}`")
        for name, dtype in docs.dtypes
        if dtype in ("string", "bigint", "int")
    ]
    max_row = F.max_by(F.struct("*"), F.struct(utf8(), *tiebreak_cols)).alias("row")
    deduped = (
        duplicate_ids.join(docs, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_row)
        .select("row.*")
    )
    return (
        duplicate_ids.join(docs, "doc_id", "left_anti")
        .union(deduped)
        .select(*(f"`{name}`" for name in docs.columns))
    )


def total(df: DataFrame, column: Column | str) -> int:
    """Return the sum of a column, or 0 if there are no rows."""
    return df.agg(F.sum(column)).first()[0] or 0


def total_span_length(spans_col: str) -> Column:
    """Return the total length of the ``(start, end)`` ranges in an array column."""
    return F.aggregate(
        spans_col,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )

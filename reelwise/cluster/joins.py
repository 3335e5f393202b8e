"""Skew-tolerant joins that broadcast based on measured table size rather than estimates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from reelwise.cluster.scratch import materialize_with_metrics
from reelwise.cluster.settings import max_broadcast_bytes, count_chunks

Keys = str | Sequence[str]

NUM_SALTS = 16
ROWS_PER_CHUNK = 500

_NUM_ID_SALTS = 4096


def _field_size_expr(field: StructField) -> str:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length(`{field.name}`), 0)"
    if isinstance(field.dataType, ArrayType):
        element_type = field.dataType.elementType
        element_bytes = (
            16 + 8 * len(element_type) if isinstance(element_type, StructType) else 8
        )
        return f"24 + {element_bytes}L * coalesce(array_size(`{field.name}`), 0)"
    return "8"


def _size_aggregates(table: DataFrame) -> list[Column]:
    """Build row count and in-memory size aggregates for numbers, strings and arrays of numbers or numeric structs."""
    row_bytes = " + ".join(["16", *map(_field_size_expr, table.schema)])
    return [
        F.expr("count(*) AS n_rows"),
        F.expr(f"coalesce(sum({row_bytes}), 0) AS n_bytes"),
    ]


def shuffle_join(
    left: DataFrame, right: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join of two tables that both grow with the data.

    Without the hint, Spark would broadcast based on its size estimate, which is far too low for compressed files
    and for operations that multiply rows.
    """
    return left.join(right.hint("merge"), _normalize_keys(on), how)


def _normalize_keys(on: Keys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def salted_join(
    facts: DataFrame, table: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts the keys of ``facts`` and replicates ``table`` once per salt value.

    The salt hashes a row's input partition id, so that duplicates are spread too, and its integer and string columns,
    which have no rounding error, so that task retries produce the same salts. Each side gets its own shuffle,
    which lets adaptive query execution split any partition that is still skewed.
    """
    hash_columns = [
        name for name, dtype in facts.dtypes if dtype in ("int", "bigint", "string")
    ]
    salt = F.pmod(
        F.xxhash64(*hash_columns, F.spark_partition_id()), F.lit(NUM_SALTS)
    ).cast("int")
    replicated = table.withColumn(
        "_salt", F.expr(f"explode(sequence(0, {NUM_SALTS - 1}))")
    )
    return shuffle_join(
        facts.withColumn("_salt", salt),
        replicated,
        [*_normalize_keys(on), "_salt"],
        how,
    ).drop("_salt")


def id_salt(df: DataFrame) -> Column:
    """Hash a row's integer columns into a salt. Adding it to a key spreads hot keys at no cost to other keys."""
    id_columns = [
        F.col(f"`{name}`") for name, dtype in df.dtypes if dtype in ("int", "bigint")
    ]
    return F.pmod(F.xxhash64(F.lit(0), *id_columns), F.lit(_NUM_ID_SALTS))


class Lookup:
    """A lookup table that is measured once, then broadcast if it is small and shuffled otherwise.

    Measuring scans the table, so use :meth:`stored` if it is expensive to compute. If the size is already known,
    pass ``size`` as (rows, bytes) to skip the scan.
    """

    def __init__(self, table: DataFrame, size: Sequence[int] | None = None):
        self.table = table
        self.n_rows, n_bytes = size or table.agg(*_size_aggregates(table)).first()
        self.is_small = n_bytes <= max_broadcast_bytes(table.sparkSession)

    @classmethod
    def stored(cls, df: DataFrame) -> "Lookup":
        """Materialize ``df`` to a scratch table, measuring its size during the write."""
        return cls(*materialize_with_metrics(df, *_size_aggregates(df)))

    def join(
        self, facts: DataFrame, on: Keys, how: str = "inner", hot_keys: bool = True
    ) -> DataFrame:
        """Join ``facts`` to the lookup table; ``how`` is inner, left, left_semi or left_anti.

        Shuffle joins are salted by default. Pass ``hot_keys=False`` if ``facts`` has a bounded number of rows per key.
        """
        if self.is_small:
            return facts.join(F.broadcast(self.table), _normalize_keys(on), how)
        return (salted_join if hot_keys else shuffle_join)(facts, self.table, on, how)


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    on: Keys,
    how: str = "inner",
    hot_keys: bool = True,
) -> DataFrame:
    """Join ``facts`` to a single-use :class:`Lookup`."""
    return Lookup(table).join(facts, on, how, hot_keys)


def split_by_keys(
    df: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys`` and rows that definitely do not.

    Uses a single-hash Bloom filter sized to the broadcast limit, regardless of the number of keys.
    """
    n_words = count_chunks(max_broadcast_bytes(df.sparkSession), 32)
    word_index = F.expr(f"pmod(shiftright(xxhash64({', '.join(on)}), 6), {n_words})")
    bit_mask = F.expr(f"shiftleft(1L, int(xxhash64({', '.join(on)}) & 63))")
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined = df.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    may_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return joined.filter(may_match).select(*df.columns), joined.filter(
        ~may_match
    ).select(*df.columns)


class ChunkedJoinTable:
    """A materialized table of distinct rows, many per ``key``, for joins with high fan-out.

    Hot keys are split into chunks that are joined in different tasks. Other keys are not split.
    """

    def __init__(
        self, table: DataFrame, key: str, rows_per_chunk: int = ROWS_PER_CHUNK
    ):
        chunk_counts = table.groupBy(key).agg(
            F.expr(f"ceil(count(*) / {rows_per_chunk:d}) AS _chunks")
        )
        self._crowded = Lookup.stored(chunk_counts.filter("_chunks > 1"))
        self._key = key
        chunk_id = F.pmod(F.xxhash64(*table.columns), F.col("_chunks"))
        self._chunked = self._with_chunk_count(table).select(
            *table.columns, chunk_id.alias("_chunk")
        )

    def join(self, df: DataFrame, n_tasks: int | None = None) -> DataFrame:
        """Inner join ``df`` to the table on its key.

        Without ``n_tasks``, Spark sizes tasks by their input and ignores the join's fan-out.
        """
        replicated = self._with_chunk_count(df).selectExpr(
            *df.columns, "explode(sequence(0L, _chunks - 1)) AS _chunk"
        )
        on = [self._key, "_chunk"]
        sides = (
            side.repartition(n_tasks, *on) if n_tasks else side
            for side in (replicated, self._chunked)
        )
        return shuffle_join(*sides, on).drop("_chunk")

    def _with_chunk_count(self, df: DataFrame) -> DataFrame:
        return self._crowded.join(df, self._key, "left").fillna(1, "_chunks")

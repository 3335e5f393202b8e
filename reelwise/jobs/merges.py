"""Maintain the current ratings and catalog tables by merging incremental batches.

Each table resolves conflicts by taking a maximum per key. A merge therefore writes only the batch's deduplicated rows,
regardless of table size, and merges are idempotent and order-independent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.operators.ratings import is_valid_rating, filter_valid_ratings
from reelwise.sources.tables import SCHEMAS
from reelwise.sources.versioned import QUARANTINE_PART, ROWS_PART, MergeTable


def _get_latest_ratings(rows: DataFrame) -> DataFrame:
    latest_df = rows.groupBy("user_id", "movie_id").agg(
        F.max(F.struct("ts", "batch_no", "rating")).alias("winner")
    )
    return latest_df.select(
        "user_id", "movie_id", "winner.rating", "winner.ts", "winner.batch_no"
    )


class CurrentRatings:
    """Table of the latest rating per user and movie.

    The row with the latest ``ts`` is kept (nulls sort first), with ties broken by the later batch and then the higher
    rating. A rating of 0 is a tombstone: it is hidden on read but retained, so an older row cannot restore the rating.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = MergeTable(
            spark,
            path,
            SCHEMAS["rating_updates"],
            ["user_id", "movie_id"],
            _get_latest_ratings,
        )

    def initialize(self, ratings: DataFrame) -> None:
        """Initialize the table from a rating log, treated as batch 0."""
        self._add_once("initial", ratings.withColumn("batch_no", F.lit(0)))

    def merge(self, batch_no: int, ratings: DataFrame) -> None:
        """Upsert a batch of ratings, skipping it if it has already been merged."""
        self._add_once(
            f"batch-{batch_no}", ratings.withColumn("batch_no", F.lit(batch_no))
        )

    def read(self) -> DataFrame:
        """Return the current ratings as ``(user_id, movie_id, rating, ts, batch_no)``, excluding tombstones."""
        return self.table.read().filter("rating != 0")

    def quarantine(self) -> DataFrame:
        """Return the rows quarantined for lacking a user, a movie or a finite rating."""
        return self.table.read_all(QUARANTINE_PART, self.table.schema)

    def _add_once(self, label: str, batch_df: DataFrame) -> None:
        if self.table.find(label):
            return
        latest_df = _get_latest_ratings(filter_valid_ratings(batch_df)).withColumn(
            "part", F.lit(ROWS_PART)
        )
        invalid_df = batch_df.filter(~is_valid_rating()).select(
            *self.table.columns, F.lit(QUARANTINE_PART).alias("part")
        )
        with self.table.new_version(label) as version:
            version.write_parts(latest_df.unionByName(invalid_df))


def _get_latest_revisions(rows: DataFrame) -> DataFrame:
    latest_df = rows.groupBy("movie_id").agg(
        F.max(F.struct("revision_id", "title", "genres")).alias("winner"),
        F.bool_or("is_initial").alias("is_initial"),
    )
    return latest_df.select(
        "movie_id", "winner.title", "winner.genres", "winner.revision_id", "is_initial"
    )


class CurrentCatalog:
    """Catalog table with one row per movie. The highest revision replaces the entire row, even with null values."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "movie_id bigint, title string, genres string, revision_id bigint, is_initial boolean"
        self.table = MergeTable(
            spark, path, schema, ["movie_id"], _get_latest_revisions
        )

    def initialize(self, movies: DataFrame) -> None:
        """Initialize the table from a catalog, keeping each movie's first row by title and then genres, nulls last."""
        sort_key = F.expr("struct(title IS NULL, title, genres IS NULL, genres)")
        deduplicated_df = movies.groupBy("movie_id").agg(F.min(sort_key).alias("least"))
        revision_defaults = "bigint(NULL) AS revision_id", "true AS is_initial"
        self.table.add_once(
            "initial",
            deduplicated_df.selectExpr(
                "movie_id", "least.title", "least.genres", *revision_defaults
            ),
        )

    def merge(self, batch_no: int, revisions: DataFrame) -> None:
        """Upsert a batch of ``(revision_id, movie_id, title, genres)``, skipping it if it has already been merged."""
        self.table.add_once(
            f"batch-{batch_no}",
            _get_latest_revisions(revisions.withColumn("is_initial", F.lit(False))),
        )

    def read(self) -> DataFrame:
        """Return ``(movie_id, title, genres, revision_id, status)``, with status 'kept', 'updated' or 'inserted'."""
        status_expr = "CASE WHEN revision_id IS NULL THEN 'kept' WHEN is_initial THEN 'updated' ELSE 'inserted' END"
        return (
            self.table.read()
            .withColumn("status", F.expr(status_expr))
            .drop("is_initial")
        )

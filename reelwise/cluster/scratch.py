"""Materialize intermediate tables to shared storage, where they survive executor loss."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from reelwise.cluster import files

CHECKPOINT_DIR = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@cache
def _get_app_scratch_dir(spark: SparkSession, shared: str | None) -> str:
    if shared is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        shared = tempfile.gettempdir()
    return files.create_temp_dir(spark, shared)


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir`` that is cleaned up when the application exits."""
    shared = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    return f"{_get_app_scratch_dir(spark, shared)}/{name}-{uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads it back."""
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Like :func:`materialize`, but also return ``aggregates``, observed during the write to avoid a second job."""
    observation = Observation()
    return materialize(df.observe(observation, *aggregates)), list(
        observation.get.values()
    )


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. With multiple threads, only the one that changed a setting restores it."""
    originals = {
        key: original
        for key, value in settings.items()
        if (original := spark.conf.get(key)) != value
    }
    for key in originals:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, original in originals.items():
            spark.conf.set(key, original)


class Scratch:
    """Context manager for the temporary tables of a multi-pass job; deletes any that remain on exit.

    Shuffle files are cleaned up as soon as each table is written, so disk usage does not accumulate across passes.
    Session ``settings`` apply while a table is computed, and ``options`` are passed to the Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: Mapping[str, str] | None = None,
        **options: str,
    ):
        self.spark = spark
        self._settings = {_SHUFFLE_CLEANUP: "true", **(settings or {})}
        self._options = options
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.free(*self._paths)

    def store(self, df: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but the table exists only until it is freed."""
        path = scratch_path(self.spark, "pass")
        with _override_conf(df.sparkSession, self._settings):
            df.write.options(**self._options).parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._paths[table] = path
        return table

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a result and retain it until the application exits."""
        table = self.store(df)
        del self._paths[table]
        return table

    def free(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`store`."""
        for table in tables:
            files.remove(self.spark, self._paths.pop(table))

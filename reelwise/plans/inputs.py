"""Input loaders shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators.matrix import build_rating_matrix
from reelwise.operators.similarity import CenteredMatrix
from reelwise.sources.tables import read_table


def load_rating_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rating matrix cells from the ratings table in ``data_dir``."""
    return build_rating_matrix(read_table(spark, data_dir, "ratings"))


def load_centered_matrix(spark: SparkSession, data_dir: str) -> CenteredMatrix:
    """Build the mean-centered matrix from the ratings table in ``data_dir``."""
    return CenteredMatrix(load_rating_cells(spark, data_dir))

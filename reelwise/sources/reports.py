"""Writers for human-readable text reports."""

from uuid import uuid4

from pyspark.sql import DataFrame

from reelwise.cluster import files
from reelwise.cluster.settings import writer_count


def write_genre_report(lines: DataFrame, path: str) -> None:
    """Write ``(genre, line)`` rows, one per genre, to a single text file in the new directory ``path``.

    The write is atomic: output goes to a hidden staging directory, which is then renamed.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    staging_path = f"{parent or '.'}/_{name}-{uuid4().hex[:12]}"
    lines.repartition(1).sortWithinPartitions("genre").select("line").write.text(
        staging_path
    )
    files.publish(lines.sparkSession, staging_path, path)


def write_recommendation_lists(
    lines: DataFrame, path: str, profile_col: str = "file_name"
) -> None:
    """Write each profile's ``line`` values in ``rank`` order as one text file in ``path/<profile_col>=<value>``."""
    sorted_lines = lines.repartition(
        writer_count(lines.sparkSession), profile_col
    ).sortWithinPartitions(profile_col, "rank")
    sorted_lines.select(profile_col, "line").write.partitionBy(profile_col).text(path)

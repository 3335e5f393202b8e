"""Command-line interface, run with ``python -m reelwise <command>`` or through ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelwise.jobs import loading, reports
from reelwise.operators.audit import check_rating_files
from reelwise.operators.genres import LEADERBOARD_SIZE
from reelwise.operators.recommendations import SPOT_CHECK_MOVIE_ID
from reelwise.operators.scoring import LIST_LENGTH, NEIGHBORS
from reelwise.plans import (
    activity,
    learning,
    matrices,
    quality,
    recommending,
    text_files,
    updating,
)
from reelwise.session import create_session_builder
from reelwise.sources.text import read_numbered_lines, stream_lines
from reelwise.sources.versioned import VersionedFolder
from reelwise.streaming.ingest import ingest_ratings

_MAX_DISPLAY_ROWS = 50


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the predefined queries in :mod:`reelwise.plans`, keyed by name."""
    return {
        name: query
        for module in (
            activity,
            matrices,
            recommending,
            quality,
            text_files,
            updating,
            learning,
        )
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def _genre_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the report of each genre's most active raters."""
    reports.genre_report(
        spark, args.input_dir, args.output_dir, args.strict, args.leaders
    )
    print(f"{args.output_dir}/{reports.GENRE_REPORT}")


def _recommend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a list of recommendations for each profile file."""
    paths = args.input_dir, args.profiles, args.output_dir
    reports.write_recommendation_report(
        spark, *paths, args.strict, args.neighbors, args.length
    )
    print(f"{VersionedFolder(spark, args.output_dir).latest().path}/{reports.LISTS}")


def _show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print each profile as it was read, one movie's similarities to it, and its recommendations."""
    options = args.movie, args.strict, args.neighbors, args.length
    lines = reports.build_console_report(spark, args.input_dir, args.profiles, *options)
    for row in lines.orderBy("file_name", "line_no").toLocalIterator():
        print(row.line)


def _load_ratings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add new and changed ratings files to a typed table."""
    _print_counts(loading.load_ratings(spark, args.source, args.table, args.strict))


def _load_catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store a catalog file as a typed table."""
    _print_counts(loading.load_catalog(spark, args.source, args.table, args.strict))


def _load_profiles(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store profile files as a typed table."""
    _print_counts(loading.load_profiles(spark, args.source, args.table))


def _print_counts(result: loading.Loaded) -> None:
    print(
        f"rows: {result.rows.count()}, lines in quarantine: {result.quarantine.count()}"
    )


def _check_ratings(spark: SparkSession, args: argparse.Namespace) -> int:
    """Show the ratings files that a strict run would refuse; exits with 1 if there are any."""
    rejected_files = check_rating_files(read_numbered_lines(spark, args.source)).filter(
        "NOT accepted"
    )
    rejected_files.orderBy("file_name").show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0 if rejected_files.isEmpty() else 1


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream arriving ratings files into a table without repeats."""
    ingest_ratings(stream_lines(spark, args.source), args.table, args.every).result()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of Parquet tables."""
    result = named_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelwise", description="Movie rating analytics and recommendations."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_args: str, **options
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **options
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    genres = add_command("genre-report", _genre_report, "input_dir", "output_dir")
    genres.add_argument(
        "--leaders", type=int, default=LEADERBOARD_SIZE, help="users per genre"
    )
    recommend = add_command(
        "recommend", _recommend, "input_dir", "profiles", "output_dir"
    )
    show = add_command("show", _show, "input_dir", "profiles")
    show.add_argument(
        "--movie",
        type=int,
        default=SPOT_CHECK_MOVIE_ID,
        help="the movie whose similarities are printed",
    )
    for command in recommend, show:
        command.add_argument(
            "--neighbors",
            type=int,
            default=NEIGHBORS,
            help="profile movies behind a prediction",
        )
        command.add_argument(
            "--length", type=int, default=LIST_LENGTH, help="movies per list"
        )
    ratings = add_command("load-ratings", _load_ratings, "source", "table")
    catalog = add_command("load-catalog", _load_catalog, "source", "table")
    add_command("load-profiles", _load_profiles, "source", "table")
    for command in genres, recommend, show, ratings, catalog:
        command.add_argument(
            "--strict",
            action="store_true",
            help="fail on bad input instead of setting it aside",
        )

    add_command("check-ratings", _check_ratings, "source")
    ingest = add_command("ingest", _ingest, "source", "table")
    ingest.add_argument(
        "--every", help="keep running with this interval, such as '1 minute'"
    )

    query_help = "\n".join(
        f"  {name}: {query.__doc__}" for name, query in named_queries().items()
    )
    raw_formatter = argparse.RawDescriptionHelpFormatter
    query = add_command(
        "query", _query, epilog=f"queries:\n{query_help}", formatter_class=raw_formatter
    )
    query.add_argument("name", choices=named_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its start",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reelwise").setLevel(logging.INFO)
    return args.run(create_session_builder().getOrCreate(), args) or 0

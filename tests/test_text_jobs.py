"""Tests for text file loading and the two report jobs. The malformed lines are synthetic test data."""

import gzip
import json

import pytest
from pyspark.errors import SparkRuntimeException

from reelwise.cli import main
from reelwise.jobs import reports
from reelwise.jobs.loading import (
    BadLineError,
    load_catalog,
    load_profiles,
    load_ratings,
)
from reelwise.operators.ratings import user_stats
from reelwise.operators.recommendations import recommend
from reelwise.sources.tables import read_table
from reelwise.sources.text import (
    read_catalog,
    read_numbered_lines,
    read_profiles,
    read_ratings,
    write_lines,
)
from reelwise.sources.versioned import VersionedFolder
from tests.samples import FOUR_RATERS, FOUR_RATERS_REPORT, make_rating_rows
from tests.support import configured, rows, stopped_before_commit

CATALOG = """\
10,"Alpha, The (1990)",Action|Drama
20,Beta (1991),Drama
30,Gamma (1992),Action
40,"Say ""Hi"" (1993)",Comedy
50,Delta (1994),(no genres listed)
60,Bare
70,Unrated (1995),Horror
"""

RECOMMENDATIONS_TEXT = """\
0. ->50<-Delta (1994)'s predicted rating is: 2.0
1. ->30<-Gamma (1992)'s predicted rating is: 1.5
2. ->60<-Bare's predicted rating is: 0.0
3. ->40<-Say "Hi" (1993)'s predicted rating is: -1.5
not found:99
"""


@pytest.fixture
def inputs(tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / "ratings.csv").write_text(
        "".join(",".join(map(str, row)) + "\n" for row in make_rating_rows(FOUR_RATERS))
    )
    (input_dir / "movies.csv").write_text(CATALOG)
    (input_dir / "me.txt").write_text("0,10,5,1700000000\n0,20,2,1700000000\n")
    return input_dir


@pytest.fixture
def source(tmp_path):
    source_dir = tmp_path / "drop box"
    source_dir.mkdir()
    return source_dir


def append(path, line):
    path.write_text(f"{path.read_text()}{line}\n")


def test_operators_accept_text_reader_output(spark, inputs):
    ratings = read_ratings(spark, f"{inputs}/ratings.csv")
    movies = read_catalog(spark, f"{inputs}/movies.csv")
    recommendations = recommend(
        ratings, movies, read_profiles(spark, f"{inputs}/*.txt"), n=2
    )
    assert rows(recommendations) == [
        ("me.txt", 1, 50, "Delta (1994)", 2.0),
        ("me.txt", 2, 30, "Gamma (1992)", 1.5),
    ]


@pytest.mark.parametrize(
    "read, good", [(read_ratings, (1, 2, 3.0, None)), (read_catalog, (1, "2", "3"))]
)
def test_read_fails_on_header_unless_declared_or_non_strict(spark, source, read, good):
    (source / "a.csv").write_text("first,second,third\n1,2,3\n")
    with pytest.raises(
        SparkRuntimeException, match="a.csv: bad_id: first,second,third"
    ):
        read(spark, str(source)).select("movie_id").count()
    assert (
        rows(read(spark, str(source), header=True))
        == rows(read(spark, str(source), strict=False))
        == [good]
    )


def test_every_rating_line_is_loaded_or_quarantined(spark, source, tmp_path):
    (source / "a b+c.csv").write_bytes(
        b"user,movie,rating\r\n01,2,3.5\r\n1,2\r\n1,2,NaN,4\r\n"
    )
    (source / "z.csv.gz").write_bytes(gzip.compress(b"1,3, 4 ,77,web"))
    loaded = load_ratings(spark, str(source), str(tmp_path / "table"))
    assert rows(loaded.rows) == [
        ("a b+c.csv", 1, 2, 3.5, None),
        ("z.csv.gz", 1, 3, 4.0, 77),
    ]
    assert rows(loaded.quarantine, "reason", "file_name", "raw_line") == [
        ("bad_id", "a b+c.csv", "user,movie,rating"),
        ("bad_rating", "a b+c.csv", "1,2,NaN,4"),
        ("short", "a b+c.csv", "1,2"),
    ]


def test_incremental_load_adds_only_new_files(spark, source, tmp_path):
    def load():
        return rows(
            load_ratings(spark, str(source), str(tmp_path / "table")).rows, "user_id"
        )

    (source / "first.csv").write_text("1,2,3\n1,2,3\n")
    assert load() == load() == [(1,), (1,)]
    (source / "second [50%].csv").write_text("2,2,3\n")
    with stopped_before_commit():
        load()
    assert load() == load() == [(1,), (1,), (2,)]


def test_modified_file_replaces_its_previously_loaded_rows(spark, source, tmp_path):
    def load():
        loaded = load_ratings(spark, str(source), str(tmp_path / "table"))
        return [
            user for (user,) in rows(loaded.rows, "user_id")
        ], loaded.quarantine.count()

    modified_file = source / "a 5%.csv"
    modified_file.write_text("1,2,3\n")
    (source / "steady.csv").write_text("9,2,3\n")
    assert load() == ([1, 9], 0)
    append(modified_file, "2,2,3\noops!")
    assert load() == load() == ([1, 2, 9], 1)
    modified_file.write_text("4,2,3\n5,2,3\n6,2,3\n")
    assert load() == ([4, 5, 6, 9], 0)


def test_hidden_file_is_reported_as_skipped(spark, source, tmp_path):
    for name in "a.csv", "_b.csv", "_SUCCESS":
        (source / name).write_text("1,2,3\n")
    [skipped] = load_ratings(spark, str(source), str(tmp_path / "table")).skipped
    assert skipped.endswith("/_b.csv")
    with pytest.raises(BadLineError, match="_b.csv is not read"):
        load_ratings(spark, str(source), str(tmp_path / "table"), strict=True)


def test_bare_carriage_return_is_not_a_line_separator(spark, source, tmp_path):
    (source / "a.csv").write_bytes(b"1,2,3\r4,5,2\r\n7,8,1\r\n")
    loaded = load_ratings(spark, str(source), str(tmp_path / "table"))
    assert rows(loaded.rows) == [("a.csv", 7, 8, 1.0, None)]
    assert rows(loaded.quarantine, "raw_line") == [("1,2,3\r4,5,2",)]


def test_failed_strict_load_leaves_table_unchanged(spark, source, tmp_path):
    (source / "a.csv").write_text("1,2,3\n1,2,three,4\n")
    with pytest.raises(BadLineError, match="a.csv: bad_rating: '1,2,three,4'"):
        load_ratings(spark, str(source), str(tmp_path / "table"), strict=True)
    with pytest.raises(BadLineError, match="bad_layout"):
        load_catalog(spark, str(source), str(tmp_path / "table"), strict=True)
    assert VersionedFolder(spark, str(tmp_path / "table")).versions() == []


def test_catalog_load_quarantines_only_unclosed_quote_line_and_preserves_long_titles(
    spark, source, tmp_path
):
    title = 'a, "b" ' * 20_000
    escaped_title = title.replace('"', '""')
    (source / "movies.csv").write_text(
        f'1,"Open,Drama\n2,"{escaped_title}",Noir\n3,,\n'
    )
    loaded = load_catalog(spark, str(source / "movies.csv"), str(tmp_path / "table"))
    assert rows(loaded.rows) == [(2, 2, title, "Noir"), (3, 3, None, None)]
    assert rows(loaded.quarantine) == [("movies.csv", 1, '1,"Open,Drama', "bad_layout")]


def test_profile_is_truncated_at_first_malformed_line_and_reported(
    spark, source, tmp_path
):
    (source / "cut.txt").write_text("0,9,5\n0,8,4\n\n0,7,3\noops\n")
    (source / "whole.txt").write_text("0,3,1\n0,3,2")
    loaded = load_profiles(spark, str(source), str(tmp_path / "table"))
    assert rows(loaded.rows) == [
        ("cut.txt", 0, 9, 5),
        ("cut.txt", 1, 8, 4),
        ("whole.txt", 0, 3, 1),
        ("whole.txt", 1, 3, 2),
    ]
    report_path = (
        VersionedFolder(spark, str(tmp_path / "table")).latest().part_path("cut_short")
    )
    assert rows(spark.read.parquet(report_path)) == [("cut.txt", 3, "", "short")]


def test_line_numbers_are_sequential_across_input_splits(spark, source):
    (source / "big.txt").write_text("".join(f"{number}\n" for number in range(1, 3001)))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        numbered_lines = rows(
            read_numbered_lines(spark, str(source)), "line_no", "raw_line"
        )
    assert numbered_lines == [(number, str(number)) for number in range(1, 3001)]


def test_lines_round_trip_through_multiple_part_files(
    spark, odd_data, as_if_huge, tmp_path
):
    lines = read_table(spark, odd_data, "rating_lines")
    write_lines(lines, str(tmp_path / "text"))
    assert len(list(tmp_path.glob("text/file_name=big.csv/part-*"))) > 1
    assert rows(read_numbered_lines(spark, str(tmp_path / "text"))) == rows(lines)


def test_genre_report_writes_single_file_and_never_overwrites(spark, inputs, tmp_path):
    append(inputs / "ratings.csv", "bad line")
    command = ["genre-report", str(inputs), str(tmp_path / "out")]
    with pytest.raises(BadLineError):
        main([*command, "--strict"])
    with stopped_before_commit("/out/"):
        main(command)
    assert not (tmp_path / "out/genre_report").exists()

    assert main(command) == 0
    [report_path] = tmp_path.glob("out/genre_report/part-*")
    assert report_path.read_text().splitlines() == FOUR_RATERS_REPORT
    latest_version = VersionedFolder(spark, str(tmp_path / "out")).latest()
    assert rows(latest_version.read("quarantine", "raw_line string")) == [("bad line",)]
    with pytest.raises(FileExistsError):
        main(command)


def test_rerun_after_failure_writes_recommendations_exactly_once(
    spark, inputs, tmp_path
):
    command = ["recommend", str(inputs), str(inputs / "me.txt"), str(tmp_path / "out")]
    with stopped_before_commit("/out/"):
        main(command)
    assert main(command) == 0

    [run_dir] = [marker.parent for marker in tmp_path.glob("out/*/_COMMITTED")]
    assert [
        part.read_text() for part in run_dir.glob("lists/file_name=me.txt/part-*")
    ] == [RECOMMENDATIONS_TEXT]
    shape = json.loads((run_dir / "rating_matrix_shape.json").read_text())
    assert shape == {"n_rows": 7, "n_cells": 13, "row_extent": 100, "col_extent": 5}
    assert rows(spark.read.parquet(str(run_dir / "part=similarity_matrix_shapes"))) == [
        ("me.txt", 5, 2, 100, 21)
    ]


def test_show_command_prints_profile_selected_movie_and_recommendations(
    spark, inputs, capsys
):
    command = ["show", str(inputs), str(inputs / "me.txt"), "--movie", "50"]
    assert main(command) == 0
    assert capsys.readouterr().out.splitlines() == [
        "The user matrix has 7 rows and 5 columns",
        "[10, 20]",
        "SIM_MATRIX. Rows: 100 Columns: 21",
        "50: (21,[10,20],[-2.0,1.0])",
        "My ratings: [5.0, 2.0]",
        *RECOMMENDATIONS_TEXT.splitlines(),
    ]
    append(inputs / "ratings.csv", "1,10,2")
    with pytest.raises(Exception, match="more than once"):
        main([*command, "--strict"])


@pytest.mark.parametrize(
    "file_name, line, complaint",
    [
        ("ratings.csv", "1,10", "short"),
        ("movies.csv", "x,y", "bad_id"),
        ("ratings.csv", "1,10,2", "more than once"),
    ],
)
def test_strict_recommendation_report_fails_on_invalid_input(
    spark, inputs, tmp_path, file_name, line, complaint
):
    append(inputs / file_name, line)
    with pytest.raises(Exception, match=complaint):
        reports.write_recommendation_report(
            spark,
            str(inputs),
            str(inputs / "me.txt"),
            str(tmp_path / "out"),
            strict=True,
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "command, file_name, n_rows",
    [
        ("load-ratings", "ratings.csv", 13),
        ("load-catalog", "movies.csv", 7),
        ("load-profiles", "me.txt", 2),
    ],
)
def test_load_commands_print_loaded_and_quarantined_counts(
    spark, inputs, tmp_path, capsys, command, file_name, n_rows
):
    append(inputs / file_name, "bad line")
    assert main([command, str(inputs / file_name), str(tmp_path / "table")]) == 0
    assert capsys.readouterr().out == f"rows: {n_rows}, lines in quarantine: 1\n"


def test_strict_read_fails_even_if_downstream_operator_filters_malformed_line(
    spark, inputs
):
    append(inputs / "ratings.csv", "bad line")
    with pytest.raises(SparkRuntimeException, match="bad line"):
        user_stats(read_ratings(spark, f"{inputs}/ratings.csv")).collect()


def test_check_ratings_command_sets_exit_status(spark, inputs):
    assert main(["check-ratings", str(inputs / "ratings.csv")]) == 0
    append(inputs / "ratings.csv", "bad line")
    assert main(["check-ratings", str(inputs / "ratings.csv")]) == 1


def test_query_command_writes_named_query_result(spark, odd_data, tmp_path):
    assert (
        main(
            [
                "query",
                "rating_matrix_shape",
                odd_data,
                "--output",
                str(tmp_path / "shape"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "shape")).count() == 1

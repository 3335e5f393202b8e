"""Check that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import pytest

from reelwise.plans import updating_sql
from reelwise.sources.tables import read_tables, stream_table
from reelwise.sources.text import stream_lines
from reelwise.streaming import aggregates, rankings
from reelwise.streaming.ingest import ingest_ratings
from tests.samples import SECONDS_PER_DAY, make_dirty_tables, write_table
from tests.support import assert_matches_sql, configured, rows, stopped_before_commit

STREAM_CASES = [
    (aggregates.live_user_stats, "ratings", [], updating_sql.STREAM_USER_STATS),
    (aggregates.live_rating_matrix, "ratings", [], updating_sql.STREAM_RATING_MATRIX),
    (
        aggregates.live_daily_genre_activity,
        "ratings",
        ["movies"],
        updating_sql.STREAM_DAILY_GENRE_ACTIVITY,
    ),
    (
        rankings.live_genre_top_users,
        "ratings",
        ["movies"],
        updating_sql.STREAM_GENRE_TOP_USERS,
    ),
    (rankings.live_trending_movies, "ratings", [], updating_sql.STREAM_TRENDING_MOVIES),
    (
        rankings.live_recommendations,
        "profile_ratings",
        ["ratings", "movies"],
        updating_sql.STREAM_PROFILE_RECOMMENDATIONS,
    ),
]


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def write_input_batch(data_dir, table_name, batch_rows):
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    write_table(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet", table_name, batch_rows
    )


def delete_checkpoint_commit(checkpoint_dir, batch_id):
    """Simulate a failure after a batch's output is written but before Spark commits it to the checkpoint."""
    for commit_file in checkpoint_dir.glob(f"**/commits/*{batch_id}*"):
        commit_file.unlink()


@pytest.mark.parametrize(
    "job, name, static, statement",
    STREAM_CASES,
    ids=[job.__name__ for job, *_ in STREAM_CASES],
)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, odd_data, tmp_path, job, name, static, statement
):
    def run():
        stream = stream_table(spark, str(tmp_path), name, files_per_batch=1)
        return job(
            stream, *read_tables(spark, odd_data, *static), str(tmp_path / "live")
        ).result()

    all_rows = make_dirty_tables()[name]
    write_input_batch(tmp_path, name, all_rows[:-60])
    run()
    write_input_batch(tmp_path, name, all_rows[-60:-8])
    with stopped_before_commit("/live/table/"):
        run()
    run()
    delete_checkpoint_commit(tmp_path / "live/checkpoint", 1)
    write_input_batch(tmp_path, name, all_rows[-8:])
    assert_matches_sql(run(), odd_data, statement)


def test_late_ratings_can_clear_following_week_ranking(spark, tmp_path):
    monday = 4 * SECONDS_PER_DAY
    write_input_batch(tmp_path, "ratings", [(1, 5, 3.0, monday + 7 * SECONDS_PER_DAY)])
    stream = stream_table(spark, str(tmp_path), "ratings")
    assert (
        rankings.live_trending_movies(stream, str(tmp_path / "live")).result().count()
        == 1
    )
    write_input_batch(
        tmp_path,
        "ratings",
        [(2, 5, 3.0, monday), (3, 5, 3.0, monday + 7 * SECONDS_PER_DAY - 1)],
    )
    trending_movies = rankings.live_trending_movies(
        stream, str(tmp_path / "live")
    ).result()
    assert [(str(week), *rest) for week, *rest in rows(trending_movies)] == [
        ("1970-01-05", 1, 5, 2, 0)
    ]


def test_restart_reuses_stored_similarities(spark, odd_data, tmp_path):
    ratings, movies = read_tables(spark, odd_data, "ratings", "movies")
    all_rows = make_dirty_tables()["profile_ratings"]
    for batch_rows, static_ratings in (all_rows[:20], ratings), (
        all_rows[20:],
        ratings.filter("raise_error('read') = 1"),
    ):
        write_input_batch(tmp_path, "profile_ratings", batch_rows)
        stream = stream_table(spark, str(tmp_path), "profile_ratings")
        recommendations = rankings.live_recommendations(
            stream, static_ratings, movies, str(tmp_path / "live")
        ).result()
    assert_matches_sql(
        recommendations, odd_data, updating_sql.STREAM_PROFILE_RECOMMENDATIONS
    )


def test_table_is_readable_while_stream_is_active(spark, tmp_path):
    write_input_batch(tmp_path, "ratings", [(1, 5, 3.0, 7), (1, 6, 4.0, None)])
    live_table = aggregates.live_user_stats(
        stream_table(spark, str(tmp_path), "ratings"),
        str(tmp_path / "live"),
        "1 second",
    )
    try:
        live_table.queries[0].processAllAvailable()
        assert live_table.queries[0].isActive
        assert rows(live_table.read()) == [(1, 2, 7.0, 3.5, 7)]
    finally:
        live_table.stop()


def test_ingest_deduplicates_across_files_and_restarts(spark, tmp_path):
    source = tmp_path / "drop"
    source.mkdir()

    def run():
        return rows(
            ingest_ratings(
                stream_lines(spark, str(source)), str(tmp_path / "live")
            ).result()
        )

    # The malformed lines are synthetic test data.
    (source / "a.csv").write_text("7,1,4\n7,1,4.0,\n7,1,4,9\noops\n7,2,0\n")
    assert run() == [(7, 1, 4.0, None), (7, 1, 4.0, 9), (7, 2, 0.0, None)]
    (source / "b.csv").write_text("007,1,4e0,yesterday\n8,1,4\noops\noops\n7,2,-0.0\n")
    run()
    delete_checkpoint_commit(tmp_path / "live/checkpoint", 1)
    assert run() == [
        (7, 1, 4.0, None),
        (7, 1, 4.0, 9),
        (7, 2, 0.0, None),
        (8, 1, 4.0, None),
    ]
    quarantine = spark.read.parquet(str(tmp_path / "live/quarantine"))
    assert rows(quarantine) == [
        ("a.csv", "oops", "short"),
        ("b.csv", "oops", "short"),
        ("b.csv", "oops", "short"),
    ]

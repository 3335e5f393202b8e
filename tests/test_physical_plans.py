"""Check the physical plan properties that queries need to scale to large data."""

import re

import pytest

from reelwise.cluster.joins import split_by_keys
from reelwise.cluster.scratch import materialize
from reelwise.cluster.settings import BROADCAST_BYTES
from reelwise.functions.dates import within_years
from reelwise.jobs.merges import CurrentRatings
from reelwise.operators import pairs, scoring
from reelwise.operators.genres import get_top_users_per_genre
from reelwise.plans import activity, matrices, recommending
from reelwise.plans.inputs import load_centered_matrix
from reelwise.sources.tables import read_table
from reelwise.sources.text import stream_lines
from reelwise.streaming.ingest import ingest_ratings, filter_new_ratings
from tests.samples import SECONDS_PER_DAY, create_df
from tests.support import configured, rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_leaderboard_prunes_columns_pushes_down_filters_and_limits_before_shuffle(
    spark, small_data, plan_of
):
    plan = plan_of(
        get_top_users_per_genre(activity.user_genre_stats(spark, small_data))
    )
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double>" in plan
    assert "ReadSchema: struct<movie_id:bigint,genres:string>" in plan
    assert re.search(r"PushedFilters: \[.*IsNotNull\(user_id\)", plan)
    assert "partial_count" in plan
    assert "row_number(), 5, Partial" in plan
    assert not re.search("Python|Arrow", plan)


def test_year_filter_is_pushed_down_as_timestamp_range(spark, small_data, plan_of):
    plan = plan_of(
        read_table(spark, small_data, "ratings").filter(within_years("ts", [2021]))
    )
    assert "GreaterThanOrEqual(ts,1609459200), LessThan(ts,1640995200)" in plan


@pytest.mark.parametrize(
    "query",
    [
        activity.users_by_activity,
        matrices.similar_movies,
        recommending.recommend_movies,
        recommending.candidate_pairs,
        recommending.recommend_with_fallback,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_row_wise_udf(
    spark, small_data, plan_of, query
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|BatchEvalPython",
        plan_of(query(spark, small_data)),
    )


def test_similarities_are_not_broadcast_based_on_size_estimates(
    spark, small_data, plan_of
):
    with configured(spark, {BROADCAST_BYTES: "0"}):
        for query in recommending.neighbor_count_sweep, recommending.profile_similarity:
            assert "Broadcast" not in plan_of(query(spark, small_data))


def test_merge_on_read_does_not_shuffle_unchanged_rows(spark, tmp_path, capsys):
    current = CurrentRatings(spark, str(tmp_path))
    current.initialize(
        create_df(spark, "ratings", [(user, 1, 3.0, 0) for user in range(50)])
    )
    current.merge(1, create_df(spark, "ratings", [(7, 1, 4.0, 1)]))
    current.read().explain()
    passthrough_plan = capsys.readouterr().out.split("Union")[1].split("FileScan")[0]
    assert "BroadcastHashJoin" in passthrough_plan and not re.search(
        "Exchange|Aggregate|Sort", passthrough_plan
    )


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, unmatched_df = split_by_keys(
        spark.range(100_000), spark.range(0, 100_000, 100), ["id"]
    )
    assert unmatched_df.filter("id % 100 = 0").isEmpty()
    assert 1000 <= candidates_df.count() == 100_000 - unmatched_df.count() < 1020


def test_ingest_deduplicates_batch_against_matching_partitions_only(
    spark, tmp_path, plan_of
):
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop/a.csv").write_text(f"1,1,3,0\n1,1,3,{40 * SECONDS_PER_DAY}\n")
    ingest_job = ingest_ratings(
        stream_lines(spark, str(tmp_path / "drop")), str(tmp_path / "live")
    )
    ingest_job.result()
    [query] = ingest_job.queries
    assert not query.lastProgress["stateOperators"]
    new_ratings = filter_new_ratings(
        create_df(spark, "ratings", [(1, 1, 3.0, 0), (1, 1, 3.0, 1)]),
        str(tmp_path / "live/ratings"),
    )
    assert [path.split("/")[-2] for path in new_ratings.inputFiles()] == ["period=0"]
    assert not re.search("EvalPython|InArrow", plan_of(new_ratings))
    assert rows(new_ratings, "ts") == [(1,)]


def test_task_counts_scale_with_cores_and_workload(
    spark, small_data, plan_of, monkeypatch
):
    def get_partition_counts(n_cores, n_products=0):
        for module in pairs, scoring:
            monkeypatch.setattr(module, "core_count", lambda _: n_cores)
        size_hints = {"size": (6000, 5_000_000), "n_products": n_products}
        pair_sums = pairs.compute_pair_sums(
            matrix.deviations, "user_id", "movie_id", **size_hints
        )
        scorer = scoring.Scorer(
            slots, matrix.movies, similarities, sizes=(15_000, 500, 6000)
        )
        plans = map(plan_of, (pair_sums, scorer.predictions()))
        return [
            int(re.search(r"direct_shuffle_partition_id\(.*\), (\d+)\)", plan)[1])
            for plan in plans
        ]

    matrix = load_centered_matrix(spark, small_data)
    slots = read_table(spark, small_data, "profile_ratings")
    similarities = materialize(matrix.similarities_to(slots))
    assert get_partition_counts(8) == [10, 8]
    assert min(get_partition_counts(1000)) >= 1000
    assert get_partition_counts(8, n_products=30 * 10**9) == [100, 8]

"""Streaming rankings: the genre leaderboard, weekly trending charts and personalized recommendations."""

from pyspark.sql import DataFrame

from reelwise.cluster.joins import Lookup
from reelwise.cluster.scratch import Scratch
from reelwise.operators.catalog import explode_genres, movie_titles
from reelwise.operators.genres import LEADERBOARD_SCHEMA, LEADERBOARD_SIZE
from reelwise.operators.profiles import get_profile_slots
from reelwise.operators.recommendations import RECOMMENDATIONS_SCHEMA
from reelwise.operators.scoring import LIST_LENGTH, NEIGHBORS, Scorer
from reelwise.operators.similarity import CenteredMatrix, symmetrize_pairs
from reelwise.operators.tallies import advance_leaderboard, rating_tallies
from reelwise.operators.trends import (
    CHART_LENGTH,
    rank_trending_movies,
    count_weekly_ratings,
)
from reelwise.sources.buckets import BUCKET, Buckets
from reelwise.sources.versioned import (
    ROWS_PART,
    KeyedTable,
    MergeTable,
    VersionedFolder,
)
from reelwise.streaming.runner import (
    LiveTable,
    for_each_batch,
    drain_batch,
    upsert_once,
)

_CHARTS_SCHEMA = (
    "week_start date, rank int, movie_id bigint, n_ratings bigint, n_before bigint"
)
_SLOTS_SCHEMA = f"profile_id bigint, pos int, movie_id bigint, rating double, {BUCKET}"
_SIMS_SCHEMA = f"anchor_id bigint, movie_id bigint, sim double, {BUCKET}"
_PROFILE_BUCKETS = Buckets("profile_id")
_ANCHOR_BUCKETS = Buckets("anchor_id")


def live_genre_top_users(
    ratings: DataFrame,
    movies: DataFrame,
    path: str,
    every: str | None = None,
    k: int = LEADERBOARD_SIZE,
) -> LiveTable:
    """Publish a full leaderboard snapshot per micro-batch by applying the changed tallies to the previous snapshot."""
    snapshots = VersionedFolder(ratings.sparkSession, f"{path}/table")

    def process_batch(updates_df: DataFrame, label: str) -> None:
        if snapshots.find(label):
            drain_batch(updates_df)
            return
        previous_df = snapshots.read_latest(ROWS_PART, LEADERBOARD_SCHEMA)
        with snapshots.new_version(label) as version:
            version.write(
                ROWS_PART,
                advance_leaderboard(
                    previous_df, version.write("changed", updates_df), k
                ),
            )

    query = for_each_batch(
        rating_tallies(ratings, Lookup(explode_genres(movies))),
        process_batch,
        path,
        every,
    )
    return LiveTable(
        lambda: snapshots.read_latest(ROWS_PART, LEADERBOARD_SCHEMA), (query,)
    )


def live_trending_movies(
    ratings: DataFrame, path: str, every: str | None = None, n: int = CHART_LENGTH
) -> LiveTable:
    """Maintain each week's top ``n`` movies by growth in rating count.

    Rows are ``(week_start, rank, movie_id, n_ratings, n_before)``. However late a rating arrives, it affects the
    charts for its event-time week and the following week, so only those are republished.
    """
    spark = ratings.sparkSession
    weekly_counts_df = count_weekly_ratings(ratings)
    counts_table = KeyedTable(
        spark,
        f"{path}/counts",
        weekly_counts_df.schema.toDDL(),
        ["week_start", "movie_id"],
    )
    charts_table = KeyedTable(spark, f"{path}/table", _CHARTS_SCHEMA, ["week_start"])

    def process_batch(updates_df: DataFrame, label: str) -> None:
        updated_weeks_df = (
            upsert_once(counts_table, updates_df, label).select("week_start").distinct()
        )
        if not charts_table.find(label):
            stale_weeks_df = _expand_week_offsets(updated_weeks_df, 0, 1)
            required_weeks_df = _expand_week_offsets(updated_weeks_df, -1, 1)
            counts_df = counts_table.read(
                lambda df: df.join(required_weeks_df, "week_start", "left_semi")
            )
            charts_table.upsert(
                label,
                rank_trending_movies(counts_df, n).join(
                    stale_weeks_df, "week_start", "left_semi"
                ),
                cleared=stale_weeks_df,
            )

    return LiveTable(
        charts_table.read,
        (for_each_batch(weekly_counts_df, process_batch, path, every),),
    )


def _expand_week_offsets(
    weeks_df: DataFrame, min_offset: int, max_offset: int
) -> DataFrame:
    offsets_df = weeks_df.selectExpr(
        "week_start", f"explode(sequence({min_offset}, {max_offset})) AS shift"
    )
    return offsets_df.selectExpr(
        "date_add(week_start, 7 * shift) AS week_start"
    ).distinct()


def live_recommendations(
    profiles: DataFrame,
    ratings: DataFrame,
    movies: DataFrame,
    path: str,
    every: str | None = None,
    k: int = NEIGHBORS,
    n: int = LIST_LENGTH,
) -> LiveTable:
    """Maintain each profile's recommendations, with titles, from a stream of profile rows and a static rating log.

    Similarities are computed on the first run and stored next to the checkpoint, bucketed by anchor. Accumulated
    profile rows are stored there too, bucketed by profile. A micro-batch reads only the data for its own profiles,
    and a restart never rereads the log.
    """
    spark = profiles.sparkSession
    model_store = VersionedFolder(spark, f"{path}/model")
    if not model_store.versions():
        with model_store.new_version("similarities") as version:
            matrix = CenteredMatrix.of_ratings(ratings)
            pairs_df = matrix.all_pairs().filter("sim IS NOT NULL").drop("n_common")
            version.write(
                "sims",
                _ANCHOR_BUCKETS.gathered(
                    symmetrize_pairs(pairs_df, "anchor_id", "movie_id")
                ),
            )
            version.write("rated", matrix.movies)
    similarities_df = model_store.read_latest("sims", _SIMS_SCHEMA)
    rated_movies_df = model_store.read_latest("rated", "movie_id bigint")
    title_lookup = Lookup.stored(movie_titles(movies))
    slots_table = MergeTable(
        spark, f"{path}/slots", _SLOTS_SCHEMA, ["profile_id"], _PROFILE_BUCKETS.sorted
    )
    recommendations_table = KeyedTable(
        spark, f"{path}/table", RECOMMENDATIONS_SCHEMA, ["profile_id"]
    )

    def process_batch(new_slots_df: DataFrame, label: str) -> None:
        updated_profiles_df = (
            slots_table.add_once(label, _PROFILE_BUCKETS.gathered(new_slots_df))
            .select("profile_id")
            .distinct()
        )
        if recommendations_table.find(label):
            return
        with Scratch(spark) as scratch:
            slots_df = scratch.store(
                slots_table.read(_PROFILE_BUCKETS.of_keys_in(updated_profiles_df)).drop(
                    "bucket"
                )
            )
            batch_similarities_df = _ANCHOR_BUCKETS.of_keys_in(
                slots_df.selectExpr("movie_id AS anchor_id")
            )(similarities_df)
            predictions_df = Scorer(
                slots_df, rated_movies_df, batch_similarities_df
            ).top_predictions(k, n)
            recommendations_table.upsert(
                label,
                title_lookup.join(predictions_df, "movie_id", "left"),
                cleared=updated_profiles_df,
            )

    return LiveTable(
        recommendations_table.read,
        (for_each_batch(get_profile_slots(profiles), process_batch, path, every),),
    )

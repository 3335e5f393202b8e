"""Detect rating campaigns (shilling attacks), in which throwaway accounts inflate or deflate a movie's ratings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.cluster.joins import Lookup, lookup_join, shuffle_join
from reelwise.cluster.scratch import Scratch, materialize
from reelwise.functions.dates import utc_week
from reelwise.operators.ratings import GUEST_USER_ID, filter_valid_ratings

_WEEK_KEYS = ["movie_id", "direction", "week"]


@dataclass(frozen=True)
class CampaignRules:
    """Thresholds for detecting weekly bursts of extreme votes, suspect accounts and campaigns."""

    push_from: float = 4.5
    sink_up_to: float = 1.0
    min_surge: float = 2.0
    """Minimum vote count for a burst, and its minimum ratio to the movie's weekly median in that direction."""
    min_dominance: float = 0.9
    """Share of the week's voters at which the ratio to the median is waived. Catches movies with no quiet weeks."""
    max_other_votes: int = 1
    """An account is suspect if it has at most this many filler votes (votes outside bursts) across all movies."""
    min_burst_share: float = 0.5
    """An account with more filler votes is still suspect if at least this share of its votes is in bursts."""
    min_padded_share: float = 0.1
    """Replaces ``min_burst_share`` when all of an account's filler votes are in the same weeks as its burst votes."""
    min_tilt: float = 4.0
    """Accounts with filler votes resemble new users, so they count only when their direction's share of voters is at
    least this many standard errors above its median, and at least halfway from the median to 1. Organic growth
    produces votes across the rating scale."""
    min_accounts: int = 5
    """Minimum number of suspect votes in a campaign's first week."""
    min_onset: float = 3.0
    """Minimum ratio of first-week suspect votes to the weekly median, unless they reach ``min_dominance``."""
    min_share: float = 0.25
    """Minimum share of first-week voters who are suspect, since a premiere also attracts regular users."""


def detect_rating_campaigns(
    ratings: DataFrame, rules: CampaignRules = CampaignRules()
) -> DataFrame:
    """Detect rating campaigns and return one row per campaign and participating account.

    A campaign starts with a burst of extreme votes on a movie, largely from accounts with little other activity, and
    continues through consecutive burst weeks. Campaign columns are ``movie_id``, ``direction`` ('push' or 'sink'),
    ``first_week``, ``last_week`` and ``n_accounts``. Account columns are ``user_id`` and the account's mean ``rating``
    and ``n_ratings`` for the movie. Votes without a timestamp cannot be assigned to a week and are never flagged.
    """
    with Scratch(ratings.sparkSession) as scratch:
        votes = scratch.store(_build_votes(ratings, rules))
        bursts = Lookup.stored(_detect_bursts(votes, rules))
        suspect_votes = scratch.keep(_find_suspect_votes(votes, bursts, rules))
    flagged = Lookup.stored(
        _assign_bursts_to_campaigns(bursts.table, suspect_votes, rules)
    ).join(suspect_votes, _WEEK_KEYS)
    return flagged.select(
        "movie_id",
        "direction",
        "first_week",
        "last_week",
        "n_accounts",
        "user_id",
        "rating",
        "n_ratings",
    )


def _build_votes(ratings: DataFrame, rules: CampaignRules) -> DataFrame:
    """Aggregate to one vote per account and movie, dated by its first rating. Extreme votes get a ``direction``."""
    votes = (
        filter_valid_ratings(ratings)
        .filter(f"user_id > {GUEST_USER_ID} AND rating != 0")
        .groupBy("user_id", "movie_id")
        .agg(
            F.expr("avg(rating) AS rating"),
            F.expr("count(*) AS n_ratings"),
            F.expr("min(ts) AS first_ts"),
        )
    )
    direction = f"CASE WHEN rating >= {rules.push_from} THEN 'push' WHEN rating <= {rules.sink_up_to} THEN 'sink' END"
    return votes.withColumns(
        {"direction": F.expr(direction), "week": utc_week("first_ts")}
    ).drop("first_ts")


def _detect_bursts(votes: DataFrame, rules: CampaignRules) -> DataFrame:
    """Return bursts with their week's total ``n_voters``. Windows run over weekly aggregates, not individual votes."""
    weekly_counts = (
        votes.filter("week IS NOT NULL")
        .groupBy("movie_id", "week")
        .agg(
            F.expr("count(*) AS n_voters"),
            F.expr("count_if(direction = 'push') AS n_push"),
            F.expr("count_if(direction = 'sink') AS n_sink"),
        )
    )
    window = "OVER (PARTITION BY movie_id, direction)"
    error_margin = f"{rules.min_tilt} * sqrt(share * (1 - share) / n_voters)"
    return (
        weekly_counts.selectExpr(
            "*", "stack(2, 'push', n_push, 'sink', n_sink) AS (direction, n)"
        )
        .withColumn("usual", F.expr(f"percentile(n, 0.5) {window}"))
        .withColumn(
            "share", F.expr(f"percentile((n + 0.5) / (n_voters + 1), 0.5) {window}")
        )
        .filter(
            f"n >= {rules.min_surge} AND (n >= {rules.min_surge} * usual OR n >= {rules.min_dominance} * n_voters)"
        )
        .withColumn(
            "is_tilted",
            F.expr(
                f"n / n_voters - share >= greatest({error_margin}, (1 - share) / 2)"
            ),
        )
        .select(*_WEEK_KEYS, "n_voters", "usual", "is_tilted")
    )


def _find_suspect_votes(
    votes: DataFrame, bursts: Lookup, rules: CampaignRules
) -> DataFrame:
    """Return the burst votes cast by suspect accounts."""
    with_bursts = bursts.join(votes, _WEEK_KEYS, "left").withColumn(
        "in_burst", F.isnotnull("n_voters")
    )
    user_window = "OVER (PARTITION BY user_id)"
    meets_burst_share = (
        f"share >= IF(is_padded, {rules.min_padded_share}, {rules.min_burst_share})"
    )
    return (
        with_bursts.selectExpr(
            "*",
            f"avg(int(in_burst)) {user_window} AS share",
            f"count_if(NOT in_burst) {user_window} AS n_others",
        )
        .filter("share > 0")
        .withColumn(
            "in_burst_week",
            F.expr("bool_or(in_burst) OVER (PARTITION BY user_id, week)"),
        )
        .withColumn("is_padded", F.expr(f"bool_and(in_burst_week) {user_window}"))
        .filter(
            f"in_burst AND (n_others <= {rules.max_other_votes} OR is_tilted AND {meets_burst_share})"
        )
        .select(*votes.columns)
    )


def _assign_bursts_to_campaigns(
    bursts: DataFrame, suspect_votes: DataFrame, rules: CampaignRules
) -> DataFrame:
    """Group consecutive burst weeks into campaigns, starting at the first week that meets the onset thresholds."""
    burst_counts = shuffle_join(
        bursts,
        suspect_votes.groupBy(*_WEEK_KEYS).agg(F.count("*").alias("n")),
        _WEEK_KEYS,
    )
    # Gaps and islands: subtracting the row number in weeks gives consecutive weeks the same key.
    streak_key = "date_sub(week, 7 * row_number() OVER (PARTITION BY movie_id, direction ORDER BY week))"
    streak_partition = "PARTITION BY movie_id, direction, streak"
    is_spike = (
        f"n >= {rules.min_onset} * usual OR n >= {rules.min_dominance} * n_voters"
    )
    is_onset = f"n >= {rules.min_accounts} AND n >= {rules.min_share} * n_voters AND ({is_spike})"
    streaks = burst_counts.withColumn("streak", F.expr(streak_key))
    campaign_weeks = streaks.withColumn(
        "begun", F.expr(f"bool_or({is_onset}) OVER ({streak_partition} ORDER BY week)")
    ).filter("begun")
    return campaign_weeks.selectExpr(
        *_WEEK_KEYS,
        f"min(week) OVER ({streak_partition}) AS first_week",
        f"max(week) OVER ({streak_partition}) AS last_week",
        f"sum(n) OVER ({streak_partition}) AS n_accounts",
    )


def exclude_flagged_accounts(ratings: DataFrame, flagged: DataFrame) -> DataFrame:
    """Remove all ratings whose ``user_id`` is in ``flagged``. The result can be passed to any other operator."""
    return lookup_join(
        ratings,
        materialize(flagged.select("user_id").distinct()),
        "user_id",
        "left_anti",
    )


def compute_campaign_impact(ratings: DataFrame, flagged: DataFrame) -> DataFrame:
    """Return each targeted movie's campaign count, and its rating count and mean with and without flagged accounts."""
    flagged = materialize(flagged)
    target_movies = flagged.groupBy("movie_id").agg(
        F.count_distinct("direction", "first_week").alias("n_campaigns"),
        F.count("*").alias("n_accounts"),
    )
    target_ratings = lookup_join(
        filter_valid_ratings(ratings), target_movies, "movie_id"
    )
    flagged_accounts = flagged.selectExpr("user_id", "true AS is_flagged").distinct()
    return (
        lookup_join(target_ratings, flagged_accounts, "user_id", "left")
        .groupBy(*target_movies.columns)
        .agg(
            F.expr("count(*) AS n_ratings"),
            F.expr("avg(rating) AS mean_rating"),
            F.expr("count_if(is_flagged IS NULL) AS n_clean"),
            F.expr("avg(IF(is_flagged IS NULL, rating, NULL)) AS clean_mean"),
        )
    )

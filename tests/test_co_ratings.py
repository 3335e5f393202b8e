"""Co-ratings are complete, and only those that might be excluded go through the lookup join."""

from reelwise.cluster.joins import Lookup
from reelwise.cluster.settings import core_count
from reelwise.operators.similarity import get_co_ratings
from tests.support import rows


def test_lookup_join_only_receives_anchors_with_exclusions(spark, monkeypatch):
    join_inputs, original_join = [], Lookup.join

    def spy_join(self, facts, on, *args, **kwargs):
        if on == ["movie_id", "anchor_id"]:
            join_inputs.append(facts)
        return original_join(self, facts, on, *args, **kwargs)

    monkeypatch.setattr(Lookup, "join", spy_join)
    deviations = spark.range(0, 8, 1, 1).selectExpr(
        "id DIV 4 AS user_id", "id % 4 AS movie_id", "1D * id AS deviation"
    )
    # Every profile with movie 1 or 2 also contains movie 0, but movie 0's two profiles share no other movie.
    slots = spark.createDataFrame(
        [(1, 0), (1, 1), (2, 0), (2, 2)], "profile_id bigint, movie_id bigint"
    )
    expected_pairs = [(1, 0), (2, 0), (3, 0), (2, 1), (3, 1), (1, 2), (3, 2)]
    expected = [
        (*pair, user, *(4 * user + movie for movie in pair))
        for pair in expected_pairs
        for user in (0, 1)
    ]
    result = get_co_ratings(deviations, slots)
    assert rows(result) == sorted(expected)
    assert result.rdd.getNumPartitions() > 2 * core_count(spark)
    assert [rows(facts.select("anchor_id").distinct()) for facts in join_inputs] == [
        [(1,), (2,)]
    ]

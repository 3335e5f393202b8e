"""Every query with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from reelwise.cli import named_queries
from tests.support import LARGE_SCALE_CONF, assert_matches_sql, configured


def _find_queries_with_sql():
    for name, query in named_queries().items():
        sql_module_name = f"{query.__module__}_sql"
        if find_spec(sql_module_name) and (
            statement := getattr(import_module(sql_module_name), name.upper(), None)
        ):
            yield name, (query, statement)


QUERIES_WITH_SQL = dict(_find_queries_with_sql())
SCENARIOS = {
    "sample_data": ("small_data", {}),
    "odd_rows_in_many_small_tasks": ("odd_data", LARGE_SCALE_CONF),
    "empty_tables": ("empty_data", {}),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def comparisons(spark, request):
    """Return a completed future per selected query. Comparisons run concurrently, as one leaves most cores idle."""
    fixture_name, conf = SCENARIOS[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def compare(query, statement):
        assert_matches_sql(query(spark, data_dir), data_dir, statement)

    with configured(spark, conf), ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(compare, *QUERIES_WITH_SQL[name])
            for name in sorted(selected)
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name", ["genre_top_users", "recommend_movies", "ranked_predictions"]
)
def test_main_queries_match_reference_sql_on_medium_data(spark, medium_data, name):
    query, statement = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, medium_data), medium_data, statement)

"""Test that every query expressible in SQL returns exactly the same result as its reference SQL statement."""

import re

import pytest

from ledgerloom.catalog import queries
from ledgerloom.plain_sql import has_sql_statement
from tests.comparison import assert_matches_named_sql, get_physical_plan

QUERIES_WITH_SQL = [name for name in queries() if has_sql_statement(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_without_nested_loop_join(spark, source, name):
    result = queries()[name](spark, source)
    assert_matches_named_sql(result, source, name)
    assert not re.search("NestedLoop|CartesianProduct", get_physical_plan(result))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_result_is_unaffected_by_session_config_and_hot_keys(
    spark, configure, as_if_large, messy, name
):
    configure(
        {
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.ansi.enabled": False,
            "spark.sql.adaptive.enabled": False,
            "spark.sql.shuffle.partitions": 5,
        }
    )
    assert_matches_named_sql(queries()[name](spark, messy), messy, name)

"""Tests that every query with reference SQL returns the same rows as that SQL in DuckDB."""

import pytest

from clickrank.queries import (
    audiences,
    audit,
    categories,
    features,
    model_input,
    quality,
    streams,
)
from tests.support import (
    assert_matches_sql,
    make_impression,
    physical_plan,
    write_tables,
)

QUERIES = [
    pytest.param(query, getattr(module, f"{name.upper()}_SQL"), id=name)
    for module in (
        audiences,
        audit,
        categories,
        features,
        model_input,
        quality,
        streams,
    )
    for name, query in vars(module).items()
    if callable(query) and hasattr(module, f"{name.upper()}_SQL")
]


@pytest.fixture(scope="module")
def bare_tables(tmp_path_factory):
    """Write one row per log with all optional columns null, and a target creative in neither."""
    required_columns = ("bid_id", "dt", "uid", "make", "model", "bid_time", "click")
    row = {
        name: value
        for name, value in make_impression().items()
        if name in required_columns
    }
    scoring_rows = [{**row, "dt": "2023-05-14"}]
    return write_tables(
        tmp_path_factory.mktemp("bare"), [row], scoring_rows, {"2023-05-14": ["a" * 32]}
    )


@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_matches_sql_on_supplied_tables(spark, small_tables, query, sql):
    assert_matches_sql(query(spark, small_tables), sql, small_tables)


@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_matches_sql_on_edge_cases_with_large_data_plans(
    spark, odd_tables, large_data_plans, query, sql
):
    result_df = query(spark, odd_tables)
    plan = physical_plan(result_df)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert_matches_sql(result_df, sql, odd_tables)


@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_matches_sql_without_candidates_or_validation_rows(
    spark, bare_tables, query, sql
):
    assert_matches_sql(query(spark, bare_tables), sql, bare_tables)

"""Test that each plan with reference SQL returns the same rows as DuckDB running that SQL on the same tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from skytally.plans import list_sql_names, load_sql
from skytally.plans.catalog import PLANS
from tests.helpers import assert_same_rows, connect_duckdb, collect_rows


def compare(spark, folder, name):
    plan_name, is_partial, _ = name.partition("_without_")
    result_df = PLANS[plan_name](spark, str(folder))
    sql_result = connect_duckdb(folder).execute(load_sql(name))
    columns = [column for column, *_ in sql_result.description]
    assert is_partial or result_df.columns == columns
    assert_same_rows(collect_rows(result_df, *columns), sql_result.fetchall())


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root):
    """Run the selected comparisons in a thread pool, since a single small plan leaves most cores idle."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(compare, spark, data_root / "sf0.01", name) for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_sql_names())
def test_plan_matches_reference_sql(comparisons, name):
    comparisons[name].result()

"""Every query with reference SQL must match the result of running that SQL in DuckDB."""

import importlib
import importlib.util
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from riskloom.plans.catalog import all_queries
from tests.helpers import assert_matches_sql, get_physical_plan

QUERIES = all_queries()
MAX_CONCURRENT_QUERIES = 5


def sql_of(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), name.upper(), None
    )


def run_selected_comparisons(request, spark, data_dir: str) -> dict[str, Future]:
    """Run a test class's selected comparisons concurrently, since on small tables each spends most of its time waiting."""

    def compare(name: str) -> None:
        result_df = QUERIES[name](spark, data_dir)
        plan = get_physical_plan(result_df)
        assert not any(
            slow_operator in plan
            for slow_operator in (
                "CartesianProduct",
                "NestedLoopJoin",
                "BatchEvalPython",
            )
        )
        assert_matches_sql(result_df, data_dir, sql_of(name))

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        return {name: pool.submit(compare, name) for name in query_names}


parametrize_queries = pytest.mark.parametrize("name", list(filter(sql_of, QUERIES)))


class TestSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, request, spark, small_dir):
        return run_selected_comparisons(request, spark, small_dir)

    @parametrize_queries
    def test_matches_reference_sql(self, comparisons, name):
        comparisons[name].result()


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, request, spark, empty_dir):
        return run_selected_comparisons(request, spark, empty_dir)

    @parametrize_queries
    def test_matches_reference_sql(self, comparisons, name):
        if name == "resample_report":
            with pytest.raises(ValueError, match="rare class"):
                comparisons[name].result()
        else:
            comparisons[name].result()

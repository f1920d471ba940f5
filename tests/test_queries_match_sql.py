"""Compare each query with its equivalent SQL, if any, on sample, edge-case and empty tables."""

import pytest

from playmart.registry import all_queries, equivalent_sql


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query", list(filter(equivalent_sql, all_queries().values())))
def test_query_matches_equivalent_sql(sql_comparisons, query, folder):
    sql_comparisons[query, folder].result()

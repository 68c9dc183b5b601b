import re

import pytest

from newsloom.queries import all_queries, sql
from tests.helpers import assert_same_rows, get_physical_plan, collect_records, run_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if sql.has_statement(name)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    expected = run_sql(data_dir, sql.load_statement(name))
    result_df = QUERIES_WITH_SQL[name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        get_physical_plan(result_df),
    )
    assert result_df.columns == expected.column_names
    assert_same_rows(collect_records(result_df), expected.to_pylist())

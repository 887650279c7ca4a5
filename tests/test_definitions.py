"""Test that every job with a SQL definition returns the same rows as that reference query."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from tallyhouse import definitions, jobs
from tests.support import assert_same_rows, get_physical_plan, collect_rows

_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "BIGINT[]": "array<bigint>",
}

# Job arguments matching the timestamps assumed by the SQL definitions.
_TIME_PARAMS = {
    **dict.fromkeys(
        ["build_measures", "strict_load_errors", "attach_warehouse"],
        {"at": datetime(2021, 7, 1)},
    ),
    "load_error_history": {
        "run_times": [datetime(2021, month, 1) for month in (1, 4, 7)]
    },
    "publish_fact_changes": {"cutoffs": [datetime(2021, 2, 5), datetime(2021, 2, 20)]},
}


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir):
    """Yield a future per selected job. Jobs run concurrently because query planning dominates on small tables."""

    def run_job(name):
        result_df = getattr(jobs, name)(spark, data_dir, **_TIME_PARAMS.get(name, {}))
        return result_df, collect_rows(result_df)

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_job, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(set(jobs.__all__) & set(definitions.names())))
def test_job_matches_sql_definition(outcomes, database, name):
    expected = database.execute(definitions.build_definition_sql(name))
    expected_dtypes = [
        (column, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
        for column, dtype, *_ in expected.description
    ]
    result_df, rows = outcomes.pop(name).result()
    assert result_df.dtypes == expected_dtypes
    assert_same_rows(rows, expected.fetchall())
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "Python")
        if operator in get_physical_plan(result_df)
    ]

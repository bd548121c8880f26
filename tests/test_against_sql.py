"""Each job with a plain-SQL restatement must agree with it on DuckDB, on clean and odd data."""

import pytest

from cellcast.checks_sql import available, sql_for
from cellcast.plans import jobs
from frames import assert_same, duck

CHECKED = [name for name in available() if hasattr(jobs, name)]


@pytest.mark.parametrize("name", CHECKED)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    expected = duck(data_dir).sql(sql_for(name)).df()
    assert_same(getattr(jobs, name)(spark, data_dir), expected, rel=1e-7, abs_tol=1e-7)

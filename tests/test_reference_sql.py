"""Every KPI and report job against its hand-written DuckDB SQL, on the
regular tables and on the tables with NULLs, repeated rows and repeated keys."""

import re

import pytest

from table_compare import assert_same_rows, data_dir, duck
from playerlens.plans import data_jobs, kpi_jobs
from playerlens.plans.reference_sql import reference_sql, reference_sql_names

def job(name):
    return getattr(kpi_jobs, name, None) or getattr(data_jobs, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    sql = reference_sql(name)
    ordered = re.search(r"^ORDER BY", sql, re.M) is not None
    assert_same_rows(job(name)(spark, path), duck(path), sql, ordered=ordered)

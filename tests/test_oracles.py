"""Every job with reference SQL returns exactly the SQL's rows."""

from __future__ import annotations

import os

import pytest

from rackline.plans import jobs
from rackline.plans.oracle import available, reference_sql
from tests.oracle_support import duck, rows_of, same_rows


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, data_dir, name, scale):
    root = os.path.join(data_dir, scale)
    sql = reference_sql(name)
    want = duck(root).execute(sql).fetchall()
    got = rows_of(getattr(jobs, name)(spark, root))
    ordered = "LIMIT" in sql.upper().split("ORDER BY")[-1] if "ORDER BY" in sql.upper() else False
    assert len(got) == len(want)
    assert same_rows(got, want, ordered)

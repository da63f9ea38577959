"""Every job that has reference SQL returns what the SQL returns."""

import pytest

from ledgerloom.plans import jobs
from ledgerloom.plans import sql as reference_sql
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_sql.available())
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    result = getattr(jobs, name)(spark, data_dir)
    assert_same(result, duck(data_dir), reference_sql.load(name))

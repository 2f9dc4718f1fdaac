"""Keyed extracts: what breaks a rule stays out, with everything that hangs on it."""

import pytest

from condoflow.plans import table_jobs
from condoflow.plans.sql import expected_sql
from helpers import duck, rows, sql_rows


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_load_of_a_folder_equals_sql(spark, data_dir, scratch, folder):
    base = f"{data_dir}/{folder}"
    got = table_jobs.load_keyed_extracts(spark, base, f"{scratch}/wh")
    assert rows(got) == sql_rows(duck(base), expected_sql("load_keyed_extracts"))

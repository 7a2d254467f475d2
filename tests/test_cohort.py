import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardspend.plans import cohort, reference_sql
from cardspend.plans.base import analytic_base_build
from conftest import assert_same_rows, duck, spark_rows


@pytest.mark.parametrize("dirname", ["sf001", "odd"])
def test_restaurant_cohort_count_matches_sql(spark, dirname, request):
    d = request.getfixturevalue(dirname)
    got = spark_rows(cohort.restaurant_cohort_count(spark, d))
    want = duck(d, reference_sql("restaurant_cohort_count"))
    assert_same_rows(got, want)
    assert got.rows[0][0] > 0

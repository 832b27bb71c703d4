import os

import pytest

from tessera.plans import weekly as w
from tests.oracle import assert_matches

CASES = {
    "clean_load": (w.clean_load_job, w.CLEAN_LOAD_SQL),
    "calendar_checks": (w.calendar_checks_job, w.CALENDAR_CHECKS_SQL),
    "yearly_transactions": (w.yearly_transactions_job, w.YEARLY_TRANSACTIONS_SQL),
    "region_month_sales": (w.region_month_sales_job, w.REGION_MONTH_SALES_SQL),
    "platform_transactions": (w.platform_transactions_job, w.PLATFORM_TRANSACTIONS_SQL),
    "platform_share": (w.platform_share_job, w.PLATFORM_SHARE_SQL),
    "demographic_share": (w.demographic_share_job, w.DEMOGRAPHIC_SHARE_SQL),
    "segment_share": (w.segment_share_job, w.SEGMENT_SHARE_SQL),
    "transaction_size": (w.transaction_size_job, w.TRANSACTION_SIZE_SQL),
    "impact": (w.impact_job, w.IMPACT_SQL),
    "impact_by_year": (w.impact_by_year_job, w.IMPACT_BY_YEAR_SQL),
    "impact_by_slice": (w.impact_by_slice_job, w.IMPACT_BY_SLICE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name, folder):
    job, sql = CASES[name]
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} dataset under TEST_DATA_DIR")
    assert_matches(job(spark, data_dir), sql, data_dir)


def test_day_first_dates_and_sunday_weeks(spark):
    from pyspark.sql import functions as F

    from tessera.functions.calendar import day_first_date, week_of_year_sunday

    df = spark.createDataFrame([("17/6/24",), ("1/1/99",), ("31/2/24",), ("x",), (None,)], "t string")
    out = df.select(day_first_date("t").alias("d")).select("d", week_of_year_sunday("d").alias("w")).collect()
    import datetime as dt

    assert [tuple(r) for r in out] == [
        (dt.date(2024, 6, 17), 25), (dt.date(1999, 1, 1), 1), (None, None), (None, None), (None, None)
    ]

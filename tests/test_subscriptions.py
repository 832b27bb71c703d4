import os

import pytest

from tessera.plans import subscriptions as s
from tests.oracle import assert_matches

CASES = {
    "trial_churn": (s.trial_churn_job, s.TRIAL_CHURN_SQL),
    "journey": (s.journey_job, s.JOURNEY_SQL),
    "churn_overview": (s.churn_overview_job, s.CHURN_OVERVIEW_SQL),
    "trials_by_month": (s.trials_by_month_job, s.TRIALS_BY_MONTH_SQL),
    "starts_after": (s.starts_after_job, s.STARTS_AFTER_SQL),
    "after_trial": (s.after_trial_job, s.AFTER_TRIAL_SQL),
    "plan_mix": (s.plan_mix_job, s.PLAN_MIX_SQL),
    "annual_upgrades": (s.annual_upgrades_job, s.ANNUAL_UPGRADES_SQL),
    "days_to_annual": (s.days_to_annual_job, s.DAYS_TO_ANNUAL_SQL),
    "conversion_buckets": (s.conversion_buckets_job, s.CONVERSION_BUCKETS_SQL),
    "downgrades": (s.downgrades_job, s.DOWNGRADES_SQL),
    "payments": (s.payments_job, s.PAYMENTS_SQL),
    "retention": (s.retention_job, s.RETENTION_SQL),
    "monthly_flows": (s.monthly_flows_job, s.MONTHLY_FLOWS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name, folder):
    job, sql = CASES[name]
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} dataset under TEST_DATA_DIR")
    assert_matches(job(spark, data_dir), sql, data_dir)


def test_journey_months_count_calendar_boundaries(spark):
    import datetime as dt

    rows = [(1, 0, dt.date(2024, 1, 31)), (1, 1, dt.date(2024, 2, 1)), (1, 1, dt.date(2024, 2, 1)),
            (1, 4, dt.date(2024, 2, 1))]
    df = spark.createDataFrame(rows, "customer_id bigint, plan_id int, start_date date")
    out = [tuple(r) for r in s.journey(df).orderBy("start_date", "plan_id").collect()]
    assert [(r[1], r[4], r[5]) for r in out] == [(0, None, None), (1, 1, 1), (4, 0, 0)]

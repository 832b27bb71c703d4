import os

import pytest

from tessera.plans import ledger
from tests.oracle import assert_matches

CASES = {
    "node_load": (ledger.node_load_job, ledger.NODE_LOAD_SQL),
    "node_count": (ledger.node_count_job, ledger.NODE_COUNT_SQL),
    "closing_balance": (ledger.closing_balance_job, ledger.CLOSING_BALANCE_SQL),
    "daily_balances": (ledger.daily_balances_job, ledger.DAILY_BALANCES_SQL),
    "balance_growth": (ledger.balance_growth_job, ledger.BALANCE_GROWTH_SQL),
    "type_totals": (ledger.type_totals_job, ledger.TYPE_TOTALS_SQL),
    "deposit_profile": (ledger.deposit_profile_job, ledger.DEPOSIT_PROFILE_SQL),
    "active_customers": (ledger.active_customers_job, ledger.ACTIVE_CUSTOMERS_SQL),
    "region_summary": (ledger.region_summary_job, ledger.REGION_SUMMARY_SQL),
    "mean_stay": (ledger.mean_stay_job, ledger.MEAN_STAY_SQL),
    "stay_percentiles": (ledger.stay_percentiles_job, ledger.STAY_PERCENTILES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name, folder):
    job, sql = CASES[name]
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} dataset under TEST_DATA_DIR")
    assert_matches(job(spark, data_dir), sql, data_dir)


def test_approx_stay_percentiles_within_one_percent_of_rank(spark, data_root):
    from tests.oracle import duck

    data_dir = os.path.join(data_root, "sf0.01")
    got = {r["region_id"]: r for r in ledger.stay_percentiles_approx_job(spark, data_dir).collect()}
    rows = duck(data_dir).execute(ledger.CLOSED_STAYS_SQL).fetchall()
    by_region: dict[int, list[int]] = {}
    for region, days in rows:
        by_region.setdefault(region, []).append(days)
    assert set(got) == set(by_region)
    for region, values in by_region.items():
        n = len(values)
        for name, p in (("p50", 0.5), ("p80", 0.8), ("p95", 0.95)):
            v = got[region][name]
            assert v in values
            assert sum(1 for x in values if x < v) / n <= p + 0.01
            assert sum(1 for x in values if x <= v) / n >= p - 0.01


def test_closing_balance_law_last_equals_signed_total(spark, edge_dir):
    from pyspark.sql import functions as F

    data_dir = edge_dir
    tx = ledger.read_table(spark, data_dir, "customer_transactions")
    last = ledger.monthly_closing_balances(tx).groupBy("customer_id").agg(
        F.max_by("closing_balance", "month_start").alias("last")
    )
    totals = ledger.signed_transactions(tx).groupBy("customer_id").agg(F.sum("amount").alias("total"))
    joined = last.join(totals, "customer_id", "full")
    assert joined.where("last IS NULL OR total IS NULL OR last <> total").count() == 0

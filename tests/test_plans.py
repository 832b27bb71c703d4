"""Plan shape: jobs stay in the JVM and avoid sorts, cartesian products and Python."""

import os

import pytest

from tessera.plans import audience, clickstream, delivery, ledger, subscriptions, weekly

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SortAggregate")

JOBS = [
    ledger.closing_balance_job, ledger.stay_percentiles_job, subscriptions.plan_mix_job, subscriptions.journey_job,
    weekly.impact_by_slice_job, weekly.platform_share_job, clickstream.visit_summary_job, clickstream.product_funnel_job,
    clickstream.traffic_overview_job, audience.leader_trend_job, audience.monthly_top_job, delivery.line_components_job,
    delivery.runner_scorecard_job, delivery.topping_usage_job,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_has_no_banned_operators(spark, data_root, job):
    df = job(spark, os.path.join(data_root, "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [b for b in BANNED if b in plan]


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    text = subscriptions.annual_upgrades_job(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(plan_id), IsNotNull(start_date), EqualTo(plan_id,3)" in text
    text = weekly.yearly_transactions_job(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<week_date:string,transactions:int>" in text


def test_results_do_not_depend_on_the_session_time_zone(spark, data_root):
    from tessera.plans import delivery

    data_dir = os.path.join(data_root, "sf0.01")
    jobs = [clickstream.visit_summary_job, clickstream.traffic_overview_job, delivery.pickup_minutes_job, delivery.order_report_job]
    before = {j.__name__: j(spark, data_dir).collect() for j in jobs}
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
        after = {j.__name__: j(spark, data_dir).collect() for j in jobs}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    for name in before:
        assert sorted(map(tuple, before[name]), key=str) == sorted(map(tuple, after[name]), key=str), name

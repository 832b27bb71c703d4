import os

import pytest

from tessera.plans import clickstream as c
from tests.oracle import assert_matches, duck

CASES = {
    "linked_users": (c.linked_users_job, c.LINKED_USERS_SQL),
    "cart_recovery": (c.cart_recovery_job, c.CART_RECOVERY_SQL),
    "traffic_overview": (c.traffic_overview_job, c.TRAFFIC_OVERVIEW_SQL),
    "cookies_per_user": (c.cookies_per_user_job, c.COOKIES_PER_USER_SQL),
    "event_counts": (c.event_counts_job, c.EVENT_COUNTS_SQL),
    "purchase_rate": (c.purchase_rate_job, c.PURCHASE_RATE_SQL),
    "top_pages": (c.top_pages_job, c.TOP_PAGES_SQL),
    "category_activity": (c.category_activity_job, c.CATEGORY_ACTIVITY_SQL),
    "product_funnel": (c.product_funnel_job, c.PRODUCT_FUNNEL_SQL),
    "top_purchased": (c.top_purchased_job, c.TOP_PURCHASED_SQL),
    "category_funnel": (c.category_funnel_job, c.CATEGORY_FUNNEL_SQL),
    "funnel_leaders": (c.funnel_leaders_job, c.FUNNEL_LEADERS_SQL),
    "mean_conversion": (c.mean_conversion_job, c.MEAN_CONVERSION_SQL),
    "user_profiles": (c.user_profiles_job, c.USER_PROFILES_SQL),
    "page_flow": (c.page_flow_job, c.PAGE_FLOW_SQL),
    "visit_summary": (c.visit_summary_job, c.VISIT_SUMMARY_SQL),
    "campaign_performance": (c.campaign_performance_job, c.CAMPAIGN_PERFORMANCE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name, folder):
    job, sql = CASES[name]
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} dataset under TEST_DATA_DIR")
    assert_matches(job(spark, data_dir), sql, data_dir)


def test_daily_cookies_within_five_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = {r["day"]: r["cookies"] for r in c.daily_cookies_approx_job(spark, data_dir).collect()}
    exact = dict(
        duck(data_dir)
        .execute("SELECT CAST(event_time AS DATE), COUNT(DISTINCT cookie_id) FROM web_events GROUP BY 1")
        .fetchall()
    )
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_funnel_law_purchased_plus_abandoned_is_adds(spark, edge_dir):
    f = c.product_funnel_job(spark, edge_dir).collect()
    assert all(r["purchased"] + r["abandoned"] == r["cart_adds"] for r in f)


def test_campaign_table_join_matches_parameter_list(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    table = spark.createDataFrame(
        c.CAMPAIGNS, "campaign_name string, start_date timestamp_ntz, end_date timestamp_ntz"
    )
    events, pages = c._ev(spark, data_dir), c._ph(spark, data_dir)
    by_list = c.visit_summary(events, pages)
    by_table = c.visit_summary(events, pages, campaigns=table)
    assert by_list.exceptAll(by_table).count() == 0 and by_table.exceptAll(by_list).count() == 0
    plan = by_table._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan

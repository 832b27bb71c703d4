import os

import pytest

from tessera.plans import delivery as d
from tests.oracle import assert_matches

CASES = {
    "experience_curve": (d.experience_curve_job, d.EXPERIENCE_CURVE_SQL),
    "runner_signups": (d.runner_signups_job, d.RUNNER_SIGNUPS_SQL),
    "peak_deliveries": (d.peak_deliveries_job, d.PEAK_DELIVERIES_SQL),
    "clean_deliveries": (d.clean_deliveries_job, d.CLEAN_DELIVERIES_SQL),
    "clean_lines": (d.clean_lines_job, d.CLEAN_LINES_SQL),
    "component_bridges": (d.component_bridges_job, d.COMPONENT_BRIDGES_SQL),
    "recipes": (d.recipes_job, d.RECIPES_SQL),
    "modifier_counts": (d.modifier_counts_job, d.MODIFIER_COUNTS_SQL),
    "line_labels": (d.line_labels_job, d.LINE_LABELS_SQL),
    "line_components": (d.line_components_job, d.LINE_COMPONENTS_SQL),
    "topping_usage": (d.topping_usage_job, d.TOPPING_USAGE_SQL),
    "revenue": (d.revenue_job, d.REVENUE_SQL),
    "profit": (d.profit_job, d.PROFIT_SQL),
    "order_counts": (d.order_counts_job, d.ORDER_COUNTS_SQL),
    "by_runner": (d.by_runner_job, d.BY_RUNNER_SQL),
    "by_pizza": (d.by_pizza_job, d.BY_PIZZA_SQL),
    "customer_mix": (d.customer_mix_job, d.CUSTOMER_MIX_SQL),
    "largest_order": (d.largest_order_job, d.LARGEST_ORDER_SQL),
    "changed_lines": (d.changed_lines_job, d.CHANGED_LINES_SQL),
    "by_hour": (d.by_hour_job, d.BY_HOUR_SQL),
    "by_weekday": (d.by_weekday_job, d.BY_WEEKDAY_SQL),
    "pickup_minutes": (d.pickup_minutes_job, d.PICKUP_MINUTES_SQL),
    "prep_by_size": (d.prep_by_size_job, d.PREP_BY_SIZE_SQL),
    "customer_distance": (d.customer_distance_job, d.CUSTOMER_DISTANCE_SQL),
    "duration_range": (d.duration_range_job, d.DURATION_RANGE_SQL),
    "speed": (d.speed_job, d.SPEED_SQL),
    "success_rate": (d.success_rate_job, d.SUCCESS_RATE_SQL),
    "order_report": (d.order_report_job, d.ORDER_REPORT_SQL),
    "runner_scorecard": (d.runner_scorecard_job, d.RUNNER_SCORECARD_SQL),
    "extend_menu": (d.extend_menu_job, d.EXTEND_MENU_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name, folder):
    job, sql = CASES[name]
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} dataset under TEST_DATA_DIR")
    assert_matches(job(spark, data_dir), sql, data_dir)

import os

import pytest

from tessera.plans import audience as a
from tests.oracle import assert_matches

CASES = {
    "sparse_rows": (a.sparse_rows_job, a.SPARSE_ROWS_SQL),
    "clean_panel": (a.clean_panel_job, a.CLEAN_PANEL_SQL),
    "dense_panel": (a.dense_panel_job, a.DENSE_PANEL_SQL),
    "rows_by_month": (a.rows_by_month_job, a.ROWS_BY_MONTH_SQL),
    "orphans": (a.orphans_job, a.ORPHANS_SQL),
    "enrich": (a.enrich_job, a.ENRICH_SQL),
    "before_creation": (a.before_creation_job, a.BEFORE_CREATION_SQL),
    "lookup_size": (a.lookup_size_job, a.LOOKUP_SIZE_SQL),
    "always_present": (a.always_present_job, a.ALWAYS_PRESENT_SQL),
    "coverage_curve": (a.coverage_curve_job, a.COVERAGE_CURVE_SQL),
    "removal_impact": (a.removal_impact_job, a.REMOVAL_IMPACT_SQL),
    "retained": (a.retained_job, a.RETAINED_SQL),
    "composition_extremes": (a.composition_extremes_job, a.COMPOSITION_EXTREMES_SQL),
    "worst_rank": (a.worst_rank_job, a.WORST_RANK_SQL),
    "volatile": (a.volatile_job, a.VOLATILE_SQL),
    "monthly_top": (a.monthly_top_job, a.MONTHLY_TOP_SQL),
    "top_frequency": (a.top_frequency_job, a.TOP_FREQUENCY_SQL),
    "top_mean": (a.top_mean_job, a.TOP_MEAN_SQL),
    "leader_trend": (a.leader_trend_job, a.LEADER_TREND_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name, folder):
    job, sql = CASES[name]
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} dataset under TEST_DATA_DIR")
    assert_matches(job(spark, data_dir), sql, data_dir, min_rows=0 if name == "always_present" else 1)


def test_dense_plus_removed_is_all_keyed_rows(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    m = a._m(spark, data_dir)
    kept = a.dense_panel(m).count()
    removed = a.removal_impact(m).agg({"removed": "sum"}).first()[0] or 0
    assert kept + removed == a.keyed_panel(m).count()

"""Audience-interest panel jobs: typing the vendor panel, coverage, rankings.

``interest_metrics`` has one row per month and interest as delivered by a
vendor (``month_year`` is ``MM-yyyy`` text; some rows lack a month or an
interest id; exact repeats occur and count once). ``interest_map`` is the
interest lookup, one row per id. "Average composition" is
``composition / index_value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.calendar import month_year_date
from tessera.functions.numeric import percent, round_half_away, trunc_div
from tessera.operators.coverage import keep_dense, periods_per_entity
from tessera.operators.extremes import rows_at_max
from tessera.operators.ranking import top_k, top_per_group
from tessera.operators.storage import replace_table, table_root
from tessera.plans.sqltext import pct_sql
from tessera.sources import read_table

PANEL_COLUMNS = ["month_date", "interest_id", "composition", "index_value", "ranking", "percentile_ranking"]
MIN_MONTHS = 6
ENRICH_INTEREST = 1000001


def typed_panel(metrics: DataFrame) -> DataFrame:
    """Distinct raw rows with the month text read as the month's first day."""
    return metrics.dropDuplicates().select(month_year_date("month_year").alias("month_date"), *PANEL_COLUMNS[1:])


def keyed_panel(metrics: DataFrame) -> DataFrame:
    """Typed rows that have both an interest id and a month."""
    return typed_panel(metrics).where(F.col("interest_id").isNotNull() & F.col("month_date").isNotNull())


def dense_panel(metrics: DataFrame, min_months: int = MIN_MONTHS) -> DataFrame:
    """Keyed rows of interests present in at least ``min_months`` distinct months."""
    return keep_dense(keyed_panel(metrics), "interest_id", "month_date", min_months)


def names(interest_map: DataFrame) -> DataFrame:
    return interest_map.select(F.col("id").alias("interest_id"), "interest_name")


def rows_by_month(metrics: DataFrame) -> DataFrame:
    """Distinct rows per month (NULL month included) and each month's share."""
    per = typed_panel(metrics).groupBy("month_date").agg(F.count(F.lit(1)).alias("rows"))
    return per.withColumn("percent", percent("rows", F.sum("rows").over(Window.partitionBy())))


def orphans(metrics: DataFrame, interest_map: DataFrame) -> DataFrame:
    """Panel ids missing from the lookup, and lookup ids with no panel rows."""
    panel = typed_panel(metrics).where(F.col("interest_id").isNotNull())
    ids = interest_map.where(F.col("id").isNotNull()).select(F.col("id").alias("interest_id"))
    metrics_only = (
        panel.join(ids, "interest_id", "left_anti")
        .groupBy("interest_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("metrics_only").alias("side"), "interest_id", "rows")
    )
    map_only = ids.join(panel.select("interest_id"), "interest_id", "left_anti").select(
        F.lit("map_only").alias("side"), "interest_id", F.lit(0).cast("long").alias("rows")
    )
    return metrics_only.unionByName(map_only)


def enrich(metrics: DataFrame, interest_map: DataFrame, interest_id: int = ENRICH_INTEREST) -> DataFrame:
    """One interest's distinct panel rows with its lookup details."""
    panel = typed_panel(metrics).where(F.col("interest_id") == interest_id)
    details = interest_map.where(F.col("id") == interest_id).select(
        F.col("id").alias("interest_id"), "interest_name", "interest_summary", "created_at", "last_modified"
    )
    return panel.join(details, "interest_id", "left").select(
        *PANEL_COLUMNS, "interest_name", "interest_summary", "created_at", "last_modified"
    )


def before_creation(metrics: DataFrame, interest_map: DataFrame) -> DataFrame:
    """Panel rows dated before their interest was created."""
    created = interest_map.select(F.col("id").alias("interest_id"), "created_at")
    early = keyed_panel(metrics).join(created, "interest_id").where(
        F.col("month_date").cast("timestamp_ntz") < F.col("created_at")
    )
    return early.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("interest_id").alias("interests"))


def lookup_size(interest_map: DataFrame) -> DataFrame:
    return interest_map.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("ids"),
        F.count_distinct("interest_name").alias("names"),
    )


def always_present(metrics: DataFrame) -> DataFrame:
    """Interests present in every month of the panel."""
    keyed = keyed_panel(metrics)
    total = keyed.agg(F.count_distinct("month_date")).scalar()
    return (
        periods_per_entity(keyed, "interest_id", "month_date")
        .where(F.col("periods") == total)
        .select("interest_id", F.col("periods").alias("months"))
    )


def coverage_curve(metrics: DataFrame) -> DataFrame:
    """Interests per number of months covered, with the share covering at least that many."""
    per = periods_per_entity(keyed_panel(metrics), "interest_id", "month_date")
    hist = per.groupBy(F.col("periods").alias("months")).agg(F.count(F.lit(1)).alias("interests"))
    at_least = F.sum("interests").over(Window.orderBy(F.desc("months")).rowsBetween(Window.unboundedPreceding, 0))
    everyone = F.sum("interests").over(Window.partitionBy())
    return hist.select("months", "interests", percent(at_least, everyone).alias("cumulative_percent"))


def _with_sparse_flag(metrics: DataFrame, min_months: int) -> DataFrame:
    keyed = keyed_panel(metrics)
    per = periods_per_entity(keyed, "interest_id", "month_date")
    return keyed.join(per, "interest_id").withColumn("sparse", F.col("periods") < min_months)


def removal_impact(metrics: DataFrame, min_months: int = MIN_MONTHS) -> DataFrame:
    """Per month, rows that removing sparse interests would drop."""
    per = _with_sparse_flag(metrics, min_months).groupBy("month_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("sparse").alias("removed")
    )
    return per.where(F.col("removed") > 0).withColumn("percent", percent("removed", "rows"))


def sparse_rows(metrics: DataFrame, min_months: int = MIN_MONTHS) -> DataFrame:
    """Keyed panel rows and interests that removing sparsely covered interests would drop."""
    flagged = _with_sparse_flag(metrics, min_months).where("sparse")
    return flagged.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("interest_id").alias("interests"))


def retained(metrics: DataFrame, min_months: int = MIN_MONTHS) -> DataFrame:
    """Per month, kept interests with a row in that month."""
    return dense_panel(metrics, min_months).groupBy("month_date").agg(
        F.count_distinct("interest_id").alias("interests")
    )


def composition_extremes(
    metrics: DataFrame, interest_map: DataFrame, k: int = 10, min_months: int = MIN_MONTHS, peak_only: bool = False
) -> DataFrame:
    """The k highest and k lowest composition rows of the dense panel.

    ``peak_only`` first keeps each interest's rows at its own largest
    composition, so an interest appears with its peak month(s) only.
    """
    dense = dense_panel(metrics, min_months)
    if peak_only:
        dense = rows_at_max(dense, ["interest_id"], "composition")
    ties = [F.asc("interest_id"), F.asc("month_date")]
    top = top_k(dense, [F.desc("composition"), *ties], k).withColumn("side", F.lit("top"))
    bottom = top_k(dense, [F.asc("composition"), *ties], k).withColumn("side", F.lit("bottom"))
    both = top.unionByName(bottom)
    return both.join(names(interest_map), "interest_id", "left").select(
        "side", "rank", "month_date", "interest_id", "interest_name", "composition"
    )


def worst_rank(metrics: DataFrame, interest_map: DataFrame, k: int = 5, min_months: int = MIN_MONTHS) -> DataFrame:
    """Interests with the largest mean ranking number, ties kept."""
    per = dense_panel(metrics, min_months).groupBy("interest_id").agg(
        trunc_div(F.sum(F.col("ranking").cast("long")), F.count("ranking")).alias("mean_ranking")
    )
    ranked = top_per_group(per, [], [F.desc("mean_ranking")], k, rank_col="rank")
    return ranked.join(names(interest_map), "interest_id", "left").select(
        "interest_id", "interest_name", "mean_ranking", F.col("rank").cast("int").alias("rank")
    )


def volatile(metrics: DataFrame, k: int = 5, min_months: int = MIN_MONTHS) -> DataFrame:
    """Most variable interests by percentile ranking, with their extreme months."""
    dense = dense_panel(metrics, min_months)
    dev = dense.groupBy("interest_id").agg(
        round_half_away(F.stddev_samp("percentile_ranking"), 2).alias("deviation")
    )
    chosen = top_per_group(dev, [], [F.desc_nulls_last("deviation")], k)
    rows = dense.join(chosen, "interest_id")
    w = Window.partitionBy("interest_id")
    rows = rows.withColumn("_lo", F.min("percentile_ranking").over(w)).withColumn(
        "_hi", F.max("percentile_ranking").over(w)
    )
    lo = rows.where(F.col("percentile_ranking") == F.col("_lo")).withColumn("side", F.lit("min"))
    hi = rows.where(F.col("percentile_ranking") == F.col("_hi")).withColumn("side", F.lit("max"))
    return lo.unionByName(hi).select("interest_id", "deviation", "side", "month_date", "percentile_ranking")


def _avg_composition(metrics: DataFrame) -> DataFrame:
    return keyed_panel(metrics).where(F.col("index_value") > 0).withColumn(
        "avg_composition", round_half_away(F.col("composition") / F.col("index_value"), 2)
    )


def monthly_top(metrics: DataFrame, k: int = 10) -> DataFrame:
    """Each month's top-k rows by rounded average composition, ties kept."""
    ranked = top_per_group(_avg_composition(metrics), ["month_date"], [F.desc("avg_composition")], k, rank_col="rank")
    return ranked.select("month_date", "interest_id", "avg_composition", F.col("rank").cast("int").alias("rank"))


def top_frequency(metrics: DataFrame, interest_map: DataFrame, k: int = 10) -> DataFrame:
    """Months each interest appears in the monthly top list."""
    per = monthly_top(metrics, k).groupBy("interest_id").agg(F.count_distinct("month_date").alias("appearances"))
    return per.join(names(interest_map), "interest_id", "left").select("interest_id", "interest_name", "appearances")


def top_mean(metrics: DataFrame, k: int = 10) -> DataFrame:
    """Mean average composition of each month's top list."""
    return monthly_top(metrics, k).groupBy("month_date").agg(
        round_half_away(F.avg("avg_composition"), 2).alias("mean_avg_composition")
    )


def leader_trend(metrics: DataFrame, interest_map: DataFrame, earlier: int = 2) -> DataFrame:
    """Monthly leader by average composition, a moving mean, and earlier leaders."""
    rows = keyed_panel(metrics).where(F.col("index_value") > 0).withColumn(
        "value", F.col("composition") / F.col("index_value")
    )
    top = rows_at_max(rows.select("month_date", "interest_id", "value"), ["month_date"], "value")
    leaders = top.groupBy("month_date", "value").agg(F.min("interest_id").alias("interest_id"))
    leaders = leaders.join(names(interest_map), "interest_id", "left")
    w = Window.orderBy("month_date")
    rounded = round_half_away("value", 2)
    label = F.when(
        F.col("interest_name").isNotNull(),
        F.concat(F.col("interest_name"), F.lit(": "), F.format_string("%.2f", rounded)),
    )
    out = leaders.select(
        "month_date",
        "interest_id",
        "interest_name",
        rounded.alias("max_index_composition"),
        label.alias("_label"),
    ).select(
        "*",
        round_half_away(F.avg("max_index_composition").over(w.rowsBetween(-earlier, 0)), 2).alias("moving_avg"),
        F.lag("_label", 1).over(w).alias("one_month_ago"),
        F.lag("_label", 2).over(w).alias("two_months_ago"),
        F.row_number().over(w).alias("_n"),
    )
    return out.where(F.col("_n") > earlier).drop("_label", "_n")


def _m(spark, data_dir):
    return read_table(spark, data_dir, "interest_metrics")


def _map(spark, data_dir):
    return read_table(spark, data_dir, "interest_map")


def clean_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the typed panel as a new version and return it."""
    return replace_table(typed_panel(_m(spark, data_dir)), table_root(spark, "interest_panel"), partition_by=["month_date"])


def dense_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the dense panel as a new version and return it."""
    return replace_table(dense_panel(_m(spark, data_dir)), table_root(spark, "interest_panel_dense"), partition_by=["month_date"])


def rows_by_month_job(spark, data_dir):
    return rows_by_month(_m(spark, data_dir))


def orphans_job(spark, data_dir):
    return orphans(_m(spark, data_dir), _map(spark, data_dir))


def enrich_job(spark, data_dir):
    return enrich(_m(spark, data_dir), _map(spark, data_dir))


def before_creation_job(spark, data_dir):
    return before_creation(_m(spark, data_dir), _map(spark, data_dir))


def lookup_size_job(spark, data_dir):
    return lookup_size(_map(spark, data_dir))


def always_present_job(spark, data_dir):
    return always_present(_m(spark, data_dir))


def coverage_curve_job(spark, data_dir):
    return coverage_curve(_m(spark, data_dir))


def removal_impact_job(spark, data_dir):
    return removal_impact(_m(spark, data_dir))


def sparse_rows_job(spark, data_dir):
    return sparse_rows(_m(spark, data_dir))


def retained_job(spark, data_dir):
    return retained(_m(spark, data_dir))


def composition_extremes_job(spark, data_dir):
    return composition_extremes(_m(spark, data_dir), _map(spark, data_dir))


def worst_rank_job(spark, data_dir):
    return worst_rank(_m(spark, data_dir), _map(spark, data_dir))


def volatile_job(spark, data_dir):
    return volatile(_m(spark, data_dir))


def monthly_top_job(spark, data_dir):
    return monthly_top(_m(spark, data_dir))


def top_frequency_job(spark, data_dir):
    return top_frequency(_m(spark, data_dir), _map(spark, data_dir))


def top_mean_job(spark, data_dir):
    return top_mean(_m(spark, data_dir))


def leader_trend_job(spark, data_dir):
    return leader_trend(_m(spark, data_dir), _map(spark, data_dir))


# Reference SQL (DuckDB dialect, raw tables as views).

_TYPED_SQL = """
(SELECT CASE WHEN regexp_matches(trim(month_year), '^[0-9]{1,2}-[0-9]{4}$')
             THEN CAST(try_strptime('01-' || trim(month_year), '%d-%m-%Y') AS DATE) END AS month_date,
        interest_id, composition, index_value, ranking, percentile_ranking
 FROM (SELECT DISTINCT * FROM interest_metrics))
"""
_KEYED_SQL = f"(SELECT * FROM {_TYPED_SQL} WHERE interest_id IS NOT NULL AND month_date IS NOT NULL)"
_DENSE_SQL = f"""
(SELECT * FROM {_KEYED_SQL} k WHERE interest_id IN (
   SELECT interest_id FROM {_KEYED_SQL} GROUP BY 1 HAVING COUNT(DISTINCT month_date) >= 6))
"""

CLEAN_PANEL_SQL = f"SELECT * FROM {_TYPED_SQL}"
DENSE_PANEL_SQL = f"SELECT * FROM {_DENSE_SQL}"

ROWS_BY_MONTH_SQL = f"""
WITH a AS (SELECT month_date, COUNT(*) AS rows FROM {_TYPED_SQL} GROUP BY 1)
SELECT month_date, rows, {pct_sql('rows', 'SUM(rows) OVER ()')} AS percent FROM a
"""

ORPHANS_SQL = f"""
SELECT 'metrics_only' AS side, interest_id, COUNT(*) AS rows FROM {_TYPED_SQL} t
WHERE interest_id IS NOT NULL AND interest_id NOT IN (SELECT id FROM interest_map WHERE id IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'map_only', id, 0 FROM interest_map
WHERE id IS NOT NULL AND id NOT IN (SELECT interest_id FROM interest_metrics WHERE interest_id IS NOT NULL)
"""

ENRICH_SQL = f"""
SELECT t.*, m.interest_name, m.interest_summary, m.created_at, m.last_modified
FROM {_TYPED_SQL} t LEFT JOIN interest_map m ON t.interest_id = m.id WHERE t.interest_id = 1000001
"""

BEFORE_CREATION_SQL = f"""
SELECT COUNT(*) AS rows, COUNT(DISTINCT k.interest_id) AS interests
FROM {_KEYED_SQL} k JOIN interest_map m ON k.interest_id = m.id WHERE CAST(k.month_date AS TIMESTAMP) < m.created_at
"""

LOOKUP_SIZE_SQL = """
SELECT COUNT(*) AS rows, COUNT(DISTINCT id) AS ids, COUNT(DISTINCT interest_name) AS names FROM interest_map
"""

ALWAYS_PRESENT_SQL = f"""
SELECT interest_id, COUNT(DISTINCT month_date) AS months FROM {_KEYED_SQL} k GROUP BY 1
HAVING COUNT(DISTINCT month_date) = (SELECT COUNT(DISTINCT month_date) FROM {_KEYED_SQL} z)
"""

COVERAGE_CURVE_SQL = f"""
WITH p AS (SELECT interest_id, COUNT(DISTINCT month_date) AS months FROM {_KEYED_SQL} k GROUP BY 1),
h AS (SELECT months, COUNT(*) AS interests FROM p GROUP BY 1)
SELECT months, interests,
       {pct_sql('SUM(interests) OVER (ORDER BY months DESC)', 'SUM(interests) OVER ()')} AS cumulative_percent FROM h
"""

_FLAGGED_SQL = f"""
(SELECT k.*, p.months < 6 AS sparse FROM {_KEYED_SQL} k
 JOIN (SELECT interest_id, COUNT(DISTINCT month_date) AS months FROM {_KEYED_SQL} z GROUP BY 1) p
 ON k.interest_id = p.interest_id)
"""

REMOVAL_IMPACT_SQL = f"""
WITH a AS (SELECT month_date, COUNT(*) AS rows, COUNT(*) FILTER (WHERE sparse) AS removed FROM {_FLAGGED_SQL} f GROUP BY 1)
SELECT month_date, rows, removed, {pct_sql('removed', 'rows')} AS percent FROM a WHERE removed > 0
"""

RETAINED_SQL = f"SELECT month_date, COUNT(DISTINCT interest_id) AS interests FROM {_DENSE_SQL} d GROUP BY 1"

COMPOSITION_EXTREMES_SQL = f"""
WITH t AS (SELECT 'top' AS side, CAST(row_number() OVER (ORDER BY composition DESC, interest_id, month_date) AS INTEGER) AS rank,
                  month_date, interest_id, composition FROM {_DENSE_SQL} d),
b AS (SELECT 'bottom' AS side, CAST(row_number() OVER (ORDER BY composition, interest_id, month_date) AS INTEGER) AS rank,
             month_date, interest_id, composition FROM {_DENSE_SQL} d),
u AS (SELECT * FROM t WHERE rank <= 10 UNION ALL SELECT * FROM b WHERE rank <= 10)
SELECT side, rank, month_date, interest_id, m.interest_name, composition FROM u LEFT JOIN interest_map m ON u.interest_id = m.id
"""

WORST_RANK_SQL = f"""
WITH a AS (SELECT interest_id, CAST(SUM(ranking) // COUNT(ranking) AS BIGINT) AS mean_ranking FROM {_DENSE_SQL} d GROUP BY 1),
r AS (SELECT *, CAST(rank() OVER (ORDER BY mean_ranking DESC) AS INTEGER) AS rank FROM a)
SELECT interest_id, m.interest_name, mean_ranking, rank FROM r LEFT JOIN interest_map m ON r.interest_id = m.id WHERE rank <= 5
"""

VOLATILE_SQL = f"""
WITH d AS (SELECT * FROM {_DENSE_SQL} x),
s AS (SELECT interest_id, round(CAST(stddev_samp(percentile_ranking) AS DECIMAL(38, 12)), 2)::DOUBLE AS deviation FROM d GROUP BY 1),
c AS (SELECT * FROM (SELECT *, rank() OVER (ORDER BY deviation DESC NULLS LAST) AS r FROM s) WHERE r <= 5),
e AS (SELECT d.*, c.deviation, MIN(percentile_ranking) OVER (PARTITION BY d.interest_id) AS lo,
             MAX(percentile_ranking) OVER (PARTITION BY d.interest_id) AS hi FROM d JOIN c ON d.interest_id = c.interest_id)
SELECT interest_id, deviation, 'min' AS side, month_date, percentile_ranking FROM e WHERE percentile_ranking = lo
UNION ALL
SELECT interest_id, deviation, 'max', month_date, percentile_ranking FROM e WHERE percentile_ranking = hi
"""

_AVG_COMPOSITION_SQL = f"""
(SELECT *, round(CAST(composition / index_value AS DECIMAL(38, 12)), 2)::DOUBLE AS avg_composition
 FROM {_KEYED_SQL} k WHERE index_value > 0)
"""
_MONTHLY_TOP_SQL = f"""
(SELECT * FROM (SELECT month_date, interest_id, avg_composition,
                       CAST(rank() OVER (PARTITION BY month_date ORDER BY avg_composition DESC) AS INTEGER) AS rank
                FROM {_AVG_COMPOSITION_SQL} a) WHERE rank <= 10)
"""

MONTHLY_TOP_SQL = f"SELECT * FROM {_MONTHLY_TOP_SQL}"

TOP_FREQUENCY_SQL = f"""
SELECT t.interest_id, m.interest_name, COUNT(DISTINCT month_date) AS appearances
FROM {_MONTHLY_TOP_SQL} t LEFT JOIN interest_map m ON t.interest_id = m.id GROUP BY 1, 2
"""

TOP_MEAN_SQL = f"""
SELECT month_date, round(CAST(AVG(avg_composition) AS DECIMAL(38, 12)), 2)::DOUBLE AS mean_avg_composition
FROM {_MONTHLY_TOP_SQL} t GROUP BY 1
"""

LEADER_TREND_SQL = f"""
WITH v AS (SELECT month_date, interest_id, composition / index_value AS value FROM {_KEYED_SQL} k WHERE index_value > 0),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY month_date ORDER BY value DESC, interest_id) AS r FROM v) WHERE r = 1),
n AS (SELECT l.month_date, l.interest_id, m.interest_name,
             round(CAST(l.value AS DECIMAL(38, 12)), 2)::DOUBLE AS mic FROM l LEFT JOIN interest_map m ON l.interest_id = m.id),
x AS (SELECT *, CASE WHEN interest_name IS NOT NULL THEN interest_name || ': ' || printf('%.2f', mic) END AS label,
             row_number() OVER (ORDER BY month_date) AS k FROM n)
SELECT month_date, interest_id, interest_name, max_index_composition, moving_avg, one_month_ago, two_months_ago
FROM (
  SELECT month_date, interest_id, interest_name, mic AS max_index_composition,
         round(CAST(AVG(mic) OVER (ORDER BY month_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DECIMAL(38, 12)), 2)::DOUBLE AS moving_avg,
         lag(label, 1) OVER (ORDER BY month_date) AS one_month_ago,
         lag(label, 2) OVER (ORDER BY month_date) AS two_months_ago, k
  FROM x) WHERE k > 2
"""

SPARSE_ROWS_SQL = f"SELECT COUNT(*) AS rows, COUNT(DISTINCT interest_id) AS interests FROM {_FLAGGED_SQL} f WHERE sparse"

"""Food delivery jobs: order lines, runner deliveries, toppings, revenue.

Inputs:

* ``customer_orders`` one row per ordered unit (identical rows are separate
  units); ``exclusions`` and ``extras`` hold topping ids as free text;
* ``runner_orders`` one row per dispatched order, with free-text pickup time,
  distance, duration and cancellation (exact repeats count once);
* ``pizza_recipes`` and ``pizza_toppings``: the small, fixed menu.

An order is delivered when its runner row has a missing cancellation (NULL,
or ``''``/``'null'`` in any case after trimming).

The menu tables are small lookups. Topping names enter the plans as a map
built once in a scalar subquery, and the menu joins are left to Spark's
size-checked automatic broadcast, so per-line work stays a projection over
the large tables instead of a shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.calendar import minutes_crossed, week_start_monday
from tessera.functions.numeric import round_half_away, trunc_div
from tessera.functions.text import clear_missing, id_list, is_missing, leading_decimal, leading_integer
from tessera.operators.storage import replace_table, table_root
from tessera.operators.sweep import daily_peaks
from tessera.sources import SCHEMAS, read_table

# Price per pizza: the first pizza costs more, every other menu pizza the base.
SPECIAL_PIZZA, SPECIAL_PRICE, BASE_PRICE = 1, 12, 10
EXTRA_FEE = 1
PAY_PER_KM = 0.30


def _no_ids() -> Column:
    return F.array().cast("array<int>")


# ---------------------------------------------------------------- staging


def typed_runner_rows(runner_orders: DataFrame) -> DataFrame:
    """Typed runner rows: NULL for missing tokens, numbers without units, a delivered flag.

    Repeated rows are kept; use this where copies cannot change the answer
    (semi joins, distinct counts, minimum and maximum), which saves a shuffle.
    """
    pickup = F.trim(clear_missing("pickup_time"))
    pickup_ts = F.when(
        pickup.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"), pickup.try_cast("timestamp_ntz")
    )
    cancellation = F.trim(clear_missing("cancellation"))
    return runner_orders.select(
        "order_id",
        "runner_id",
        pickup_ts.alias("pickup_time"),
        leading_decimal(clear_missing("distance")).alias("distance_km"),
        leading_integer(clear_missing("duration")).alias("duration_min"),
        cancellation.alias("cancellation"),
        cancellation.isNull().alias("delivered"),
    )


def clean_deliveries(runner_orders: DataFrame) -> DataFrame:
    """One typed row per dispatched order (exact repeats removed)."""
    return typed_runner_rows(runner_orders.dropDuplicates())


def delivered(runner_orders: DataFrame) -> DataFrame:
    """Clean runner rows of delivered orders, one per order."""
    return clean_deliveries(runner_orders).where("delivered")


def delivered_ids(runner_orders: DataFrame) -> DataFrame:
    """Order ids with a delivered runner row (may repeat; for semi joins)."""
    return runner_orders.where(is_missing("cancellation")).select("order_id")


def order_lines(customer_orders: DataFrame) -> DataFrame:
    """Order lines with topping-id lists and a line number within the order.

    Lines are numbered by pizza, then the raw modifier texts (NULL first), so
    identical lines get consecutive numbers and the numbering does not depend
    on file order (customer and time break any remaining tie). The window is per order, whose size is bounded.
    """
    w = Window.partitionBy("order_id").orderBy("pizza_id", "exclusions", "extras", "customer_id", "order_time")
    return customer_orders.select(
        "order_id",
        F.row_number().over(w).cast("int").alias("line_no"),
        "customer_id",
        "pizza_id",
        id_list(clear_missing("exclusions")).alias("exclusions"),
        id_list(clear_missing("extras")).alias("extras"),
        "order_time",
    )


def unit_lists(customer_orders: DataFrame) -> DataFrame:
    """Order rows with their modifier lists (no line numbers; no shuffle)."""
    return customer_orders.select(
        "order_id",
        "customer_id",
        "pizza_id",
        "order_time",
        id_list(clear_missing("exclusions")).alias("exclusions"),
        id_list(clear_missing("extras")).alias("extras"),
    )


def topping_names(pizza_toppings: DataFrame) -> Column:
    """Map topping_id -> topping_name, computed once as a scalar subquery."""
    return pizza_toppings.agg(
        F.map_from_entries(F.collect_list(F.struct("topping_id", "topping_name")))
    ).scalar()


def recipes(pizza_recipes: DataFrame) -> DataFrame:
    """Menu pizzas with their recipe as a sorted array of topping ids."""
    return pizza_recipes.select("pizza_id", "pizza_name", id_list("toppings").alias("recipe"))


def _names_of(ids: Column, names: str = "_names") -> Column:
    """Known names of ``ids`` (unknown ids skipped), in code-point order."""
    return F.array_sort(F.filter(F.transform(ids, lambda i: F.element_at(F.col(names), i)), lambda n: n.isNotNull()))


def _with_menu(lines: DataFrame, pizza_recipes: DataFrame, pizza_toppings: DataFrame, how: str) -> DataFrame:
    menu = recipes(pizza_recipes)
    return lines.join(menu, "pizza_id", how).withColumn("_names", topping_names(pizza_toppings))


def component_bridges(
    customer_orders: DataFrame, pizza_recipes: DataFrame, pizza_toppings: DataFrame
) -> DataFrame:
    """One row per (owner, topping) for recipes, exclusions and extras, with names."""
    names = topping_names(pizza_toppings)
    rec = recipes(pizza_recipes).select(
        F.lit("recipe").alias("kind"),
        "pizza_id",
        F.lit(None).cast("long").alias("order_id"),
        F.lit(None).cast("int").alias("line_no"),
        F.explode("recipe").alias("topping_id"),
    )
    lines = order_lines(customer_orders)
    mods = [
        lines.select(
            F.lit(kind).alias("kind"),
            F.lit(None).cast("int").alias("pizza_id"),
            "order_id",
            "line_no",
            F.explode(col).alias("topping_id"),
        )
        for kind, col in (("exclusion", "exclusions"), ("extra", "extras"))
    ]
    out = rec.unionByName(mods[0]).unionByName(mods[1]).withColumn("_names", names)
    return out.select(
        "kind", "pizza_id", "order_id", "line_no", "topping_id",
        F.element_at(F.col("_names"), F.col("topping_id")).alias("topping_name"),
    )


# ---------------------------------------------------------------- counts


def order_sizes(customer_orders: DataFrame) -> DataFrame:
    """Per order: units (rows), customer and order time."""
    return customer_orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("units"),
        F.min("customer_id").alias("customer_id"),
        F.min("order_time").alias("order_time"),
    )


def order_counts(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    status = clean_deliveries(runner_orders).select("order_id", "delivered")
    per = order_sizes(customer_orders).join(status, "order_id", "left")
    return per.agg(
        F.sum("units").alias("units"),
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("delivered")).alias("delivered_orders"),
        F.count_if(~F.col("delivered")).alias("cancelled_orders"),
    )


def by_runner(runner_orders: DataFrame) -> DataFrame:
    d = runner_orders.where(is_missing("cancellation"))
    return d.groupBy("runner_id").agg(F.count_distinct("order_id").alias("delivered_orders"))


def _delivered_units(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    return customer_orders.join(delivered_ids(runner_orders), "order_id", "left_semi")


def by_pizza(customer_orders: DataFrame, runner_orders: DataFrame, pizza_recipes: DataFrame) -> DataFrame:
    units = _delivered_units(customer_orders, runner_orders).groupBy("pizza_id").agg(
        F.count(F.lit(1)).alias("delivered_units")
    )
    return pizza_recipes.select("pizza_id", "pizza_name").join(units, "pizza_id", "left").select(
        "pizza_id", "pizza_name", F.coalesce("delivered_units", F.lit(0)).alias("delivered_units")
    )


def customer_mix(customer_orders: DataFrame, pizza_recipes: DataFrame) -> DataFrame:
    per = customer_orders.groupBy("customer_id", "pizza_id").agg(F.count(F.lit(1)).alias("units"))
    return per.join(pizza_recipes.select("pizza_id", "pizza_name"), "pizza_id").select(
        "customer_id", "pizza_id", "pizza_name", "units"
    )


def largest_order(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Delivered orders with the most units; every tied order appears."""
    sizes = order_sizes(customer_orders).join(delivered_ids(runner_orders), "order_id", "left_semi")
    top = sizes.agg(F.max("units")).scalar()
    return sizes.where(F.col("units") == top).select("order_id", "units")


def changed_lines(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    lines = unit_lists(_delivered_units(customer_orders, runner_orders))
    has_x, has_e = F.col("exclusions").isNotNull(), F.col("extras").isNotNull()
    return lines.groupBy("customer_id").agg(
        F.count_if(has_x | has_e).alias("changed_units"),
        F.count_if(~(has_x | has_e)).alias("unchanged_units"),
        F.count_if(has_x & has_e).alias("both_units"),
    )


def by_hour(customer_orders: DataFrame) -> DataFrame:
    return customer_orders.groupBy(F.hour("order_time").alias("hour")).agg(F.count(F.lit(1)).alias("units"))


def by_weekday(customer_orders: DataFrame) -> DataFrame:
    return customer_orders.groupBy(F.date_format("order_time", "EEEE").alias("weekday")).agg(
        F.count(F.lit(1)).alias("units")
    )


# ---------------------------------------------------------------- runner times


def _timed_orders(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Delivered orders with a readable pickup and lines: size and prep minutes."""
    d = delivered(runner_orders).where(F.col("pickup_time").isNotNull())
    return d.join(order_sizes(customer_orders), "order_id").withColumn(
        "minutes", minutes_crossed("order_time", "pickup_time")
    )


def pickup_minutes(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    return _timed_orders(customer_orders, runner_orders).groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("minutes").alias("mean_minutes")
    )


def prep_by_size(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    per = _timed_orders(customer_orders, runner_orders).groupBy(F.col("units").alias("size")).agg(
        F.count(F.lit(1)).alias("orders"), F.avg("minutes").alias("mean_prep_minutes")
    )
    return per.withColumn("mean_minutes_per_unit", F.col("mean_prep_minutes") / F.col("size"))


def customer_distance(customer_orders: DataFrame, runner_orders: DataFrame, grain: str = "unit") -> DataFrame:
    """Mean delivered distance per customer, each order weighted by its units
    (``grain="order"``: each order once)."""
    d = delivered(runner_orders).where(F.col("distance_km").isNotNull()).select("order_id", "distance_km")
    lines = customer_orders.groupBy("order_id", "customer_id").agg(F.count(F.lit(1)).alias("units"))
    if grain == "order":
        lines = lines.withColumn("units", F.lit(1).cast("long"))
    elif grain != "unit":
        raise ValueError(f"unknown grain {grain!r}")
    per = lines.join(d, "order_id")
    return per.groupBy("customer_id").agg(
        (F.sum(F.col("distance_km") * F.col("units")) / F.sum("units")).alias("mean_km")
    )


def duration_range(runner_orders: DataFrame) -> DataFrame:
    d = typed_runner_rows(runner_orders).where("delivered")
    return d.agg(F.max("duration_min").alias("longest_min"), F.min("duration_min").alias("shortest_min")).withColumn(
        "spread_min", F.col("longest_min") - F.col("shortest_min")
    )


def speed_kmh(distance: str = "distance_km", duration: str = "duration_min") -> Column:
    """distance / duration * 60, unrounded; NULL when unknown or duration is 0."""
    return F.when(F.col(duration) > 0, F.col(distance) / F.col(duration) * 60)


def speed(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    sizes = customer_orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("units"))
    d = delivered(runner_orders).join(sizes, "order_id", "left")
    return d.select(
        "order_id",
        "runner_id",
        "distance_km",
        "duration_min",
        round_half_away(speed_kmh(), 2).alias("speed_kmh"),
        F.coalesce("units", F.lit(0)).alias("units"),
    )


def success_rate(runner_orders: DataFrame) -> DataFrame:
    per = typed_runner_rows(runner_orders).groupBy("runner_id").agg(
        F.count_distinct("order_id").alias("dispatched"),
        F.count_distinct(F.when(F.col("delivered"), F.col("order_id"))).alias("delivered"),
    )
    return per.withColumn("success_percent", trunc_div(F.col("delivered") * 100, "dispatched").cast("int"))


def order_report(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """One row per delivered order that has lines: times, wait, duration, speed, units."""
    d = delivered(runner_orders).join(order_sizes(customer_orders), "order_id")
    wait = F.floor(F.timestamp_diff("SECOND", F.col("order_time"), F.col("pickup_time")) / 60).cast("long")
    return d.select(
        "order_id",
        "customer_id",
        "runner_id",
        "order_time",
        "pickup_time",
        wait.alias("wait_minutes"),
        "duration_min",
        round_half_away(speed_kmh(), 2).alias("speed_kmh"),
        "units",
    )


def runner_scorecard(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Dispatch, delivery, pickup delay, speed and distance per runner in one pass."""
    starts = customer_orders.groupBy("order_id").agg(F.min("order_time").alias("order_time"))
    r = clean_deliveries(runner_orders).join(starts, "order_id", "left")
    pickup = F.when(F.col("delivered") & F.col("pickup_time").isNotNull(), minutes_crossed("order_time", "pickup_time"))
    per = r.groupBy("runner_id").agg(
        F.count_distinct("order_id").alias("dispatched"),
        F.count_distinct(F.when(F.col("delivered"), F.col("order_id"))).alias("delivered"),
        F.avg(pickup).alias("mean_pickup_minutes"),
        F.avg(F.when(F.col("delivered"), speed_kmh())).alias("mean_speed_kmh"),
        F.coalesce(F.sum(F.when(F.col("delivered"), F.col("distance_km"))), F.lit(0.0)).alias("total_km"),
    )
    return per.select(
        "runner_id",
        "dispatched",
        "delivered",
        trunc_div(F.col("delivered") * 100, "dispatched").cast("int").alias("success_percent"),
        "mean_pickup_minutes",
        "mean_speed_kmh",
        "total_km",
    )


# ---------------------------------------------------------------- toppings


def recipe_names(pizza_recipes: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    r = recipes(pizza_recipes).withColumn("_names", topping_names(pizza_toppings))
    names = _names_of(F.coalesce("recipe", _no_ids()))
    return r.select("pizza_id", "pizza_name", F.when(F.size(names) > 0, F.array_join(names, ", ")).alias("toppings"))


def modifier_counts(customer_orders: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    lines = unit_lists(customer_orders)
    ids = F.concat(
        F.transform(F.coalesce("exclusions", _no_ids()), lambda i: F.struct(F.lit("exclusion").alias("kind"), i.alias("topping_id"))),
        F.transform(F.coalesce("extras", _no_ids()), lambda i: F.struct(F.lit("extra").alias("kind"), i.alias("topping_id"))),
    )
    per = lines.select(F.inline(ids)).groupBy("kind", "topping_id").agg(F.count(F.lit(1)).alias("uses"))
    return per.withColumn("_names", topping_names(pizza_toppings)).select(
        "kind", "topping_id", F.element_at(F.col("_names"), F.col("topping_id")).alias("topping_name"), "uses"
    )


def line_labels(customer_orders: DataFrame, pizza_recipes: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """'Name - Exclude a, b - Extra c' per order line of a menu pizza."""
    lines = _with_menu(order_lines(customer_orders), pizza_recipes, pizza_toppings, "inner")
    excl = _names_of(F.coalesce("exclusions", _no_ids()))
    extra = _names_of(F.coalesce("extras", _no_ids()))
    label = F.concat(
        F.col("pizza_name"),
        F.when(F.size(excl) > 0, F.concat(F.lit(" - Exclude "), F.array_join(excl, ", "))).otherwise(F.lit("")),
        F.when(F.size(extra) > 0, F.concat(F.lit(" - Extra "), F.array_join(extra, ", "))).otherwise(F.lit("")),
    )
    return lines.select("order_id", "line_no", label.alias("label"))


def _kept(recipe: Column, exclusions: Column, extras: Column) -> tuple[Column, Column]:
    """Recipe toppings and extras that survive the exclusions (an exclusion beats an extra)."""
    x = F.coalesce(exclusions, _no_ids())
    return F.array_except(F.coalesce(recipe, _no_ids()), x), F.array_except(F.coalesce(extras, _no_ids()), x)


def line_components(customer_orders: DataFrame, pizza_recipes: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """The toppings each line gets, by name, doubled ones written '2x'."""
    lines = _with_menu(order_lines(customer_orders), pizza_recipes, pizza_toppings, "inner")
    kept_recipe, kept_extras = _kept(F.col("recipe"), F.col("exclusions"), F.col("extras"))
    lines = lines.withColumn("_r", kept_recipe).withColumn("_e", kept_extras)
    entries = F.transform(
        F.array_union("_r", "_e"),
        lambda i: F.struct(
            F.element_at(F.col("_names"), i).alias("name"),
            (F.array_contains("_r", i) & F.array_contains("_e", i)).alias("doubled"),
        ),
    )
    known = F.array_sort(F.filter(entries, lambda s: s["name"].isNotNull()))
    text = F.transform(known, lambda s: F.when(s["doubled"], F.concat(F.lit("2x"), s["name"])).otherwise(s["name"]))
    return lines.select(
        "order_id", "line_no", F.concat(F.col("pizza_name"), F.lit(": "), F.array_join(text, ", ")).alias("components")
    )


def topping_usage(
    customer_orders: DataFrame, runner_orders: DataFrame, pizza_recipes: DataFrame, pizza_toppings: DataFrame
) -> DataFrame:
    """Quantity of each topping over delivered units: recipe 1, extra 1 more."""
    units = _with_menu(unit_lists(_delivered_units(customer_orders, runner_orders)), pizza_recipes, pizza_toppings, "left")
    kept_recipe, kept_extras = _kept(F.col("recipe"), F.col("exclusions"), F.col("extras"))
    used = units.select(F.explode(F.concat(kept_recipe, kept_extras)).alias("topping_id"))
    per = used.groupBy("topping_id").agg(F.count(F.lit(1)).alias("quantity"))
    return per.withColumn("_names", topping_names(pizza_toppings)).select(
        "topping_id", F.element_at(F.col("_names"), F.col("topping_id")).alias("topping_name"), "quantity"
    )


# ---------------------------------------------------------------- money


def _price(pizza: Column) -> Column:
    return F.when(pizza == SPECIAL_PIZZA, SPECIAL_PRICE).otherwise(BASE_PRICE)


def revenue(customer_orders: DataFrame, runner_orders: DataFrame, pizza_recipes: DataFrame, extra_fee: int = EXTRA_FEE) -> DataFrame:
    units = unit_lists(_delivered_units(customer_orders, runner_orders)).join(
        pizza_recipes.select("pizza_id"), "pizza_id", "left_semi"
    )
    agg = units.agg(
        F.count(F.lit(1)).alias("units"),
        F.coalesce(F.sum(_price(F.col("pizza_id"))), F.lit(0)).cast("long").alias("revenue"),
        F.coalesce(F.sum(F.coalesce(F.size("extras"), F.lit(0)).cast("long")), F.lit(0)).alias("extras"),
    )
    return agg.withColumn("revenue_with_extras", F.col("revenue") + F.col("extras") * extra_fee)


def profit(
    customer_orders: DataFrame, runner_orders: DataFrame, pizza_recipes: DataFrame, per_km: float = PAY_PER_KM
) -> DataFrame:
    """Delivered revenue minus runner pay, paying each order's distance once."""
    rev = revenue(customer_orders, runner_orders, pizza_recipes).select("revenue")
    pay = delivered(runner_orders).agg(
        (F.lit(per_km) * F.coalesce(F.sum("distance_km"), F.lit(0.0))).alias("runner_pay")
    )
    return rev.withColumn("runner_pay", pay.scalar()).withColumn("profit", F.col("revenue") - F.col("runner_pay"))


def extend_menu(
    pizza_recipes: DataFrame, new_id: int = 7, new_name: str = "Everything", new_toppings: tuple[int, ...] = tuple(range(1, 17))
) -> DataFrame:
    """The menu plus one new pizza, unless its id is already taken."""
    spark = pizza_recipes.sparkSession
    text = ", ".join(str(i) for i in sorted(new_toppings))
    new = spark.createDataFrame([(new_id, new_name, text)], "pizza_id int, pizza_name string, toppings string")
    return pizza_recipes.unionByName(new.join(pizza_recipes.select("pizza_id"), "pizza_id", "left_anti"))


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Distinct ratings of 1 to 5; others say nothing."""
    return ratings.where(F.col("rating").between(1, 5)).distinct()


def load_ratings(ratings: DataFrame, root: str, runner_orders: DataFrame) -> DataFrame:
    """Create a typed ratings table, append valid ratings of delivered orders, read it back.

    Each call appends to the table at ``root`` (created with its schema if
    absent) and returns the whole table.
    """
    spark, schema = ratings.sparkSession, SCHEMAS["ratings"]
    columns = [F.col(name).cast(kind.lower()).alias(name) for name, kind in (f.split() for f in schema.split(", "))]
    typed = valid_ratings(ratings.select(columns)).join(delivered_ids(runner_orders), "order_id", "left_semi")
    spark.createDataFrame([], schema).write.mode("ignore").parquet(root)
    typed.write.mode("append").parquet(root)
    return spark.read.schema(schema).parquet(root)


def peak_deliveries(runner_orders: DataFrame) -> DataFrame:
    """Per day, orders on the road and the largest number of them at one moment.

    An order is on the road from pickup until its duration has passed; delivered
    orders without a readable pickup time or duration are left out.
    """
    on_road = delivered(runner_orders).where(F.col("pickup_time").isNotNull() & F.col("duration_min").isNotNull())
    on_road = on_road.withColumn("back", F.col("pickup_time") + F.make_dt_interval(mins="duration_min"))
    peaks = daily_peaks(on_road, "pickup_time", "back")
    return peaks.select("day", F.col("spans").alias("orders"), "peak", "peak_start")


PEAK_DELIVERIES_SQL = r"""
WITH typed AS (
  SELECT order_id, try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') AS pickup,
         TRY_CAST(nullif(regexp_extract(trim(duration), '^([0-9]+)', 1), '') AS INT) AS minutes
  FROM (SELECT DISTINCT * FROM runner_orders)
  WHERE cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null')),
road AS (SELECT pickup AS a, pickup + to_minutes(minutes) AS b FROM typed WHERE pickup IS NOT NULL AND minutes > 0),
cut AS (SELECT d AS day, greatest(a, d) AS a, least(b, d + INTERVAL 1 DAY) AS b
        FROM (SELECT a, b, unnest(generate_series(date_trunc('day', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS d FROM road)),
open AS (SELECT m.day, m.a, (SELECT count(*) FROM cut c WHERE c.day = m.day AND c.a <= m.a AND m.a < c.b) AS n
         FROM (SELECT DISTINCT day, a FROM cut) m),
best AS (SELECT day, max(n) AS peak, min(struct_pack(k := -n, a := a)).a AS peak_start FROM open GROUP BY day)
SELECT CAST(best.day AS DATE) AS day, (SELECT count(*) FROM cut WHERE cut.day = best.day) AS orders, peak, CAST(peak_start AS TIMESTAMP) AS peak_start FROM best
"""


def signups_per_week(runners: DataFrame) -> DataFrame:
    """Runner registrations per week, weeks starting on Monday."""
    return runners.groupBy(week_start_monday("registration_date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("runners")
    )


# ---------------------------------------------------------------- jobs


def _co(spark, data_dir):
    return read_table(spark, data_dir, "customer_orders")


def _ro(spark, data_dir):
    return read_table(spark, data_dir, "runner_orders")


def _pr(spark, data_dir):
    return read_table(spark, data_dir, "pizza_recipes")


def _pt(spark, data_dir):
    return read_table(spark, data_dir, "pizza_toppings")


def runner_signups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return signups_per_week(read_table(spark, data_dir, "runners"))


RUNNER_SIGNUPS_SQL = "SELECT CAST(date_trunc('week', registration_date) AS DATE) AS week_start, COUNT(*) AS runners FROM runners GROUP BY 1"


def ratings_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new ratings table for each run, so that repeating the job adds nothing twice."""
    return load_ratings(read_table(spark, data_dir, "ratings"), f"{table_root(spark, 'order_ratings')}/run={uuid.uuid4().hex}", _ro(spark, data_dir))


def clean_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean order lines as a new version and return them."""
    return replace_table(order_lines(_co(spark, data_dir)), table_root(spark, "order_lines"))


def clean_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean deliveries as a new version and return them."""
    return replace_table(clean_deliveries(_ro(spark, data_dir)), table_root(spark, "deliveries"))


def component_bridges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the recipe, exclusion and extra bridges (one folder per kind) and return them."""
    out = component_bridges(_co(spark, data_dir), _pr(spark, data_dir), _pt(spark, data_dir))
    return replace_table(out, table_root(spark, "topping_bridges"), partition_by=["kind"])


def recipes_job(spark, data_dir):
    return recipe_names(_pr(spark, data_dir), _pt(spark, data_dir))


def modifier_counts_job(spark, data_dir):
    return modifier_counts(_co(spark, data_dir), _pt(spark, data_dir))


def line_labels_job(spark, data_dir):
    return line_labels(_co(spark, data_dir), _pr(spark, data_dir), _pt(spark, data_dir))


def line_components_job(spark, data_dir):
    return line_components(_co(spark, data_dir), _pr(spark, data_dir), _pt(spark, data_dir))


def topping_usage_job(spark, data_dir):
    return topping_usage(_co(spark, data_dir), _ro(spark, data_dir), _pr(spark, data_dir), _pt(spark, data_dir))


def revenue_job(spark, data_dir):
    return revenue(_co(spark, data_dir), _ro(spark, data_dir), _pr(spark, data_dir))


def profit_job(spark, data_dir):
    return profit(_co(spark, data_dir), _ro(spark, data_dir), _pr(spark, data_dir))


def runner_scorecard_job(spark, data_dir):
    return runner_scorecard(_co(spark, data_dir), _ro(spark, data_dir))


def changed_lines_job(spark, data_dir):
    return changed_lines(_co(spark, data_dir), _ro(spark, data_dir))


def by_hour_job(spark, data_dir):
    return by_hour(_co(spark, data_dir))


def by_weekday_job(spark, data_dir):
    return by_weekday(_co(spark, data_dir))


def pickup_minutes_job(spark, data_dir):
    return pickup_minutes(_co(spark, data_dir), _ro(spark, data_dir))


def prep_by_size_job(spark, data_dir):
    return prep_by_size(_co(spark, data_dir), _ro(spark, data_dir))


def customer_distance_job(spark, data_dir):
    return customer_distance(_co(spark, data_dir), _ro(spark, data_dir))


def duration_range_job(spark, data_dir):
    return duration_range(_ro(spark, data_dir))


def speed_job(spark, data_dir):
    return speed(_co(spark, data_dir), _ro(spark, data_dir))


def success_rate_job(spark, data_dir):
    return success_rate(_ro(spark, data_dir))


def order_counts_job(spark, data_dir):
    return order_counts(_co(spark, data_dir), _ro(spark, data_dir))


def by_runner_job(spark, data_dir):
    return by_runner(_ro(spark, data_dir))


def by_pizza_job(spark, data_dir):
    return by_pizza(_co(spark, data_dir), _ro(spark, data_dir), _pr(spark, data_dir))


def customer_mix_job(spark, data_dir):
    return customer_mix(_co(spark, data_dir), _pr(spark, data_dir))


def largest_order_job(spark, data_dir):
    return largest_order(_co(spark, data_dir), _ro(spark, data_dir))


def order_report_job(spark, data_dir):
    return order_report(_co(spark, data_dir), _ro(spark, data_dir))


def extend_menu_job(spark, data_dir):
    return extend_menu(_pr(spark, data_dir))


# ---------------------------------------------------------------- reference SQL
# DuckDB dialect, raw tables as views.


def _ids_sql(col: str) -> str:
    pieces = f"list_transform(string_split(coalesce({col}, ''), ','), lambda p: trim(p))"
    digits = f"list_filter({pieces}, lambda p: regexp_matches(p, '^[0-9]+$'))"
    ints = f"list_filter(list_transform({digits}, lambda p: try_cast(p AS INTEGER)), lambda p: p IS NOT NULL)"
    return f"nullif(list_sort(list_distinct({ints})), [])"


def _missing_sql(col: str) -> str:
    return f"({col} IS NULL OR lower(trim({col})) IN ('', 'null'))"


_DELIVERIES_SQL = f"""
(SELECT order_id, runner_id,
        CASE WHEN regexp_matches(trim(pickup_time), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
             THEN try_cast(trim(pickup_time) AS TIMESTAMP) END AS pickup_time,
        try_cast(nullif(regexp_extract(trim(distance), '^([0-9]+(\\.[0-9]+)?)', 1), '') AS DOUBLE) AS distance_km,
        try_cast(nullif(regexp_extract(trim(duration), '^([0-9]+)', 1), '') AS INTEGER) AS duration_min,
        CASE WHEN {_missing_sql('cancellation')} THEN NULL ELSE trim(cancellation) END AS cancellation,
        {_missing_sql('cancellation')} AS delivered
 FROM (SELECT DISTINCT * FROM runner_orders))
"""
_DELIVERED_SQL = f"(SELECT * FROM {_DELIVERIES_SQL} d WHERE delivered)"
_LINES_SQL = f"""
(SELECT order_id,
        CAST(row_number() OVER (PARTITION BY order_id ORDER BY pizza_id, exclusions NULLS FIRST, extras NULLS FIRST, customer_id, order_time) AS INTEGER) AS line_no,
        customer_id, pizza_id, {_ids_sql('exclusions')} AS exclusions, {_ids_sql('extras')} AS extras, order_time
 FROM customer_orders)
"""
_DELIVERED_LINES_SQL = f"(SELECT * FROM {_LINES_SQL} l WHERE order_id IN (SELECT order_id FROM {_DELIVERED_SQL} d))"
_RECIPES_SQL = f"(SELECT pizza_id, pizza_name, {_ids_sql('toppings')} AS recipe FROM pizza_recipes)"
_SIZES_SQL = """
(SELECT order_id, COUNT(*) AS units, MIN(customer_id) AS customer_id, MIN(order_time) AS order_time
 FROM customer_orders GROUP BY 1)
"""
_MINUTES_SQL = "(CAST(floor(epoch({b}) / 60) AS BIGINT) - CAST(floor(epoch({a}) / 60) AS BIGINT))"

CLEAN_DELIVERIES_SQL = f"SELECT * FROM {_DELIVERIES_SQL} d"
CLEAN_LINES_SQL = f"SELECT * FROM {_LINES_SQL} l"

COMPONENT_BRIDGES_SQL = f"""
WITH b AS (
  SELECT 'recipe' AS kind, pizza_id, CAST(NULL AS BIGINT) AS order_id, CAST(NULL AS INTEGER) AS line_no,
         unnest(recipe) AS topping_id FROM {_RECIPES_SQL} r
  UNION ALL SELECT 'exclusion', CAST(NULL AS INTEGER), order_id, line_no, unnest(exclusions) FROM {_LINES_SQL} l
  UNION ALL SELECT 'extra', CAST(NULL AS INTEGER), order_id, line_no, unnest(extras) FROM {_LINES_SQL} l)
SELECT b.kind, b.pizza_id, b.order_id, b.line_no, b.topping_id, t.topping_name
FROM b LEFT JOIN pizza_toppings t ON b.topping_id = t.topping_id
"""

RECIPES_SQL = f"""
WITH u AS (SELECT pizza_id, unnest(recipe) AS tid FROM {_RECIPES_SQL} r),
n AS (SELECT pizza_id, string_agg(t.topping_name, ', ' ORDER BY t.topping_name) AS s
      FROM u JOIN pizza_toppings t ON u.tid = t.topping_id GROUP BY 1)
SELECT p.pizza_id, p.pizza_name, n.s AS toppings FROM pizza_recipes p LEFT JOIN n ON p.pizza_id = n.pizza_id
"""

MODIFIER_COUNTS_SQL = f"""
WITH u AS (SELECT 'exclusion' AS kind, unnest(exclusions) AS topping_id FROM {_LINES_SQL} l
           UNION ALL SELECT 'extra', unnest(extras) FROM {_LINES_SQL} l)
SELECT kind, u.topping_id, t.topping_name, COUNT(*) AS uses
FROM u LEFT JOIN pizza_toppings t ON u.topping_id = t.topping_id GROUP BY 1, 2, 3
"""

_NAMES_SQL = """
(SELECT string_agg(t.topping_name, ', ' ORDER BY t.topping_name)
 FROM (SELECT unnest({lst}) AS tid) z JOIN pizza_toppings t ON z.tid = t.topping_id)
"""

LINE_LABELS_SQL = f"""
WITH l AS (SELECT l.*, r.pizza_name FROM {_LINES_SQL} l JOIN pizza_recipes r ON l.pizza_id = r.pizza_id),
x AS (SELECT order_id, line_no, string_agg(t.topping_name, ', ' ORDER BY t.topping_name) AS s
      FROM (SELECT order_id, line_no, unnest(exclusions) AS tid FROM l) u JOIN pizza_toppings t ON u.tid = t.topping_id GROUP BY 1, 2),
e AS (SELECT order_id, line_no, string_agg(t.topping_name, ', ' ORDER BY t.topping_name) AS s
      FROM (SELECT order_id, line_no, unnest(extras) AS tid FROM l) u JOIN pizza_toppings t ON u.tid = t.topping_id GROUP BY 1, 2)
SELECT l.order_id, l.line_no,
       l.pizza_name || coalesce(' - Exclude ' || x.s, '') || coalesce(' - Extra ' || e.s, '') AS label
FROM l LEFT JOIN x ON l.order_id = x.order_id AND l.line_no = x.line_no
       LEFT JOIN e ON l.order_id = e.order_id AND l.line_no = e.line_no
"""

LINE_COMPONENTS_SQL = f"""
WITH k AS (SELECT l.order_id, l.line_no, r.pizza_name,
                  list_filter(coalesce(r.recipe, []), lambda v: NOT list_contains(coalesce(l.exclusions, []), v)) AS kr,
                  list_filter(coalesce(l.extras, []), lambda v: NOT list_contains(coalesce(l.exclusions, []), v)) AS ke
           FROM {_LINES_SQL} l JOIN {_RECIPES_SQL} r ON l.pizza_id = r.pizza_id),
u AS (SELECT order_id, line_no, kr, ke, unnest(list_distinct(kr || ke)) AS tid FROM k),
n AS (SELECT order_id, line_no,
             string_agg(CASE WHEN list_contains(kr, tid) AND list_contains(ke, tid) THEN '2x' || t.topping_name
                             ELSE t.topping_name END, ', ' ORDER BY t.topping_name) AS s
      FROM u JOIN pizza_toppings t ON u.tid = t.topping_id GROUP BY 1, 2)
SELECT k.order_id, k.line_no, k.pizza_name || ': ' || coalesce(n.s, '') AS components
FROM k LEFT JOIN n ON k.order_id = n.order_id AND k.line_no = n.line_no
"""

TOPPING_USAGE_SQL = f"""
WITH k AS (SELECT list_filter(coalesce(r.recipe, []), lambda v: NOT list_contains(coalesce(l.exclusions, []), v)) AS kr,
                  list_filter(coalesce(l.extras, []), lambda v: NOT list_contains(coalesce(l.exclusions, []), v)) AS ke
           FROM {_DELIVERED_LINES_SQL} l LEFT JOIN {_RECIPES_SQL} r ON l.pizza_id = r.pizza_id),
u AS (SELECT unnest(kr || ke) AS topping_id FROM k)
SELECT u.topping_id, t.topping_name, COUNT(*) AS quantity
FROM u LEFT JOIN pizza_toppings t ON u.topping_id = t.topping_id GROUP BY 1, 2
"""

REVENUE_SQL = f"""
WITH u AS (SELECT * FROM {_DELIVERED_LINES_SQL} l WHERE pizza_id IN (SELECT pizza_id FROM pizza_recipes)),
a AS (SELECT COUNT(*) AS units, CAST(COALESCE(SUM(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END), 0) AS BIGINT) AS revenue,
             CAST(COALESCE(SUM(COALESCE(len(extras), 0)), 0) AS BIGINT) AS extras FROM u)
SELECT units, revenue, extras, revenue + extras AS revenue_with_extras FROM a
"""

PROFIT_SQL = f"""
WITH r AS ({REVENUE_SQL}),
p AS (SELECT 0.3 * COALESCE(SUM(distance_km), 0.0) AS runner_pay FROM {_DELIVERED_SQL} d)
SELECT revenue, runner_pay, revenue - runner_pay AS profit FROM r, p
"""

ORDER_COUNTS_SQL = f"""
SELECT CAST(SUM(s.units) AS BIGINT) AS units, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE d.delivered) AS delivered_orders, COUNT(*) FILTER (WHERE NOT d.delivered) AS cancelled_orders
FROM {_SIZES_SQL} s LEFT JOIN {_DELIVERIES_SQL} d ON s.order_id = d.order_id
"""

BY_RUNNER_SQL = f"SELECT runner_id, COUNT(DISTINCT order_id) AS delivered_orders FROM {_DELIVERED_SQL} d GROUP BY 1"

BY_PIZZA_SQL = f"""
SELECT p.pizza_id, p.pizza_name, COUNT(l.order_id) AS delivered_units
FROM pizza_recipes p LEFT JOIN (SELECT * FROM customer_orders WHERE order_id IN (SELECT order_id FROM {_DELIVERED_SQL} d)) l
  ON p.pizza_id = l.pizza_id GROUP BY 1, 2
"""

CUSTOMER_MIX_SQL = """
SELECT c.customer_id, c.pizza_id, p.pizza_name, COUNT(*) AS units
FROM customer_orders c JOIN pizza_recipes p ON c.pizza_id = p.pizza_id GROUP BY 1, 2, 3
"""

LARGEST_ORDER_SQL = f"""
WITH s AS (SELECT order_id, units FROM {_SIZES_SQL} z WHERE order_id IN (SELECT order_id FROM {_DELIVERED_SQL} d))
SELECT order_id, units FROM s WHERE units = (SELECT MAX(units) FROM s)
"""

CHANGED_LINES_SQL = f"""
SELECT customer_id,
       COUNT(*) FILTER (WHERE exclusions IS NOT NULL OR extras IS NOT NULL) AS changed_units,
       COUNT(*) FILTER (WHERE exclusions IS NULL AND extras IS NULL) AS unchanged_units,
       COUNT(*) FILTER (WHERE exclusions IS NOT NULL AND extras IS NOT NULL) AS both_units
FROM {_DELIVERED_LINES_SQL} l GROUP BY 1
"""

BY_HOUR_SQL = "SELECT CAST(hour(order_time) AS INTEGER) AS hour, COUNT(*) AS units FROM customer_orders GROUP BY 1"
BY_WEEKDAY_SQL = "SELECT dayname(order_time) AS weekday, COUNT(*) AS units FROM customer_orders GROUP BY 1"

_TIMED_SQL = f"""
(SELECT d.runner_id, s.units, {_MINUTES_SQL.format(a='s.order_time', b='d.pickup_time')} AS minutes
 FROM {_DELIVERED_SQL} d JOIN {_SIZES_SQL} s ON d.order_id = s.order_id WHERE d.pickup_time IS NOT NULL)
"""

PICKUP_MINUTES_SQL = f"SELECT runner_id, COUNT(*) AS orders, AVG(minutes) AS mean_minutes FROM {_TIMED_SQL} t GROUP BY 1"

PREP_BY_SIZE_SQL = f"""
SELECT units AS size, COUNT(*) AS orders, AVG(minutes) AS mean_prep_minutes, AVG(minutes) / units AS mean_minutes_per_unit
FROM {_TIMED_SQL} t GROUP BY 1
"""

CUSTOMER_DISTANCE_SQL = f"""
SELECT c.customer_id, AVG(d.distance_km) AS mean_km
FROM customer_orders c JOIN {_DELIVERED_SQL} d ON c.order_id = d.order_id WHERE d.distance_km IS NOT NULL GROUP BY 1
"""

DURATION_RANGE_SQL = f"""
SELECT MAX(duration_min) AS longest_min, MIN(duration_min) AS shortest_min, MAX(duration_min) - MIN(duration_min) AS spread_min
FROM {_DELIVERED_SQL} d
"""

_SPEED_SQL = "round(CAST(CASE WHEN duration_min > 0 THEN distance_km / duration_min * 60 END AS DECIMAL(38, 12)), 2)::DOUBLE"

SPEED_SQL = f"""
SELECT d.order_id, d.runner_id, d.distance_km, d.duration_min, {_SPEED_SQL} AS speed_kmh, COALESCE(s.units, 0) AS units
FROM {_DELIVERED_SQL} d LEFT JOIN {_SIZES_SQL} s ON d.order_id = s.order_id
"""

SUCCESS_RATE_SQL = f"""
SELECT runner_id, COUNT(DISTINCT order_id) AS dispatched, COUNT(DISTINCT order_id) FILTER (WHERE delivered) AS delivered,
       CAST(100 * COUNT(DISTINCT order_id) FILTER (WHERE delivered) // COUNT(DISTINCT order_id) AS INTEGER) AS success_percent
FROM {_DELIVERIES_SQL} d GROUP BY 1
"""

ORDER_REPORT_SQL = f"""
SELECT d.order_id, s.customer_id, d.runner_id, s.order_time, d.pickup_time,
       CAST(floor((epoch(d.pickup_time) - epoch(s.order_time)) / 60) AS BIGINT) AS wait_minutes,
       d.duration_min, {_SPEED_SQL} AS speed_kmh, s.units
FROM {_DELIVERED_SQL} d JOIN {_SIZES_SQL} s ON d.order_id = s.order_id
"""

RUNNER_SCORECARD_SQL = f"""
WITH r AS (SELECT d.*, s.order_time FROM {_DELIVERIES_SQL} d LEFT JOIN {_SIZES_SQL} s ON d.order_id = s.order_id)
SELECT runner_id, COUNT(DISTINCT order_id) AS dispatched, COUNT(DISTINCT order_id) FILTER (WHERE delivered) AS delivered,
       CAST(100 * COUNT(DISTINCT order_id) FILTER (WHERE delivered) // COUNT(DISTINCT order_id) AS INTEGER) AS success_percent,
       AVG(CASE WHEN delivered AND pickup_time IS NOT NULL THEN {_MINUTES_SQL.format(a='order_time', b='pickup_time')} END) AS mean_pickup_minutes,
       AVG(CASE WHEN delivered AND duration_min > 0 THEN distance_km / duration_min * 60 END) AS mean_speed_kmh,
       COALESCE(SUM(CASE WHEN delivered THEN distance_km END), 0.0) AS total_km
FROM r GROUP BY 1
"""

EXTEND_MENU_SQL = """
SELECT * FROM pizza_recipes
UNION ALL
SELECT 7, 'Everything', '1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16'
WHERE NOT EXISTS (SELECT 1 FROM pizza_recipes WHERE pizza_id = 7)
"""


def peak_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_deliveries(_ro(spark, data_dir))


def experience_curve(runner_orders: DataFrame, runners: DataFrame, ratings: DataFrame) -> DataFrame:
    """Speed and ratings of delivered orders by the runner's time since registration, in months of 30 days.

    Orders without a readable pickup time, or picked up before the runner
    registered, are left out; an order's latest valid rating counts.
    """
    rated = valid_ratings(ratings).groupBy("order_id").agg(F.max_by("rating", "rated_at").alias("rating"))
    days = F.datediff(F.to_date("pickup_time"), "registration_date")
    orders = delivered(runner_orders).join(runners, "runner_id").where(days >= 0).join(rated, "order_id", "left")
    return orders.groupBy(F.floor(days / 30).cast("int").alias("months")).agg(
        F.count_distinct("runner_id").alias("runners"),
        F.count(F.lit(1)).alias("orders"),
        F.count("rating").alias("rated"),
        F.avg(speed_kmh()).alias("mean_speed_kmh"),
        F.avg("rating").alias("mean_rating"),
    )


def experience_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return experience_curve(_ro(spark, data_dir), read_table(spark, data_dir, "runners"), read_table(spark, data_dir, "ratings"))


EXPERIENCE_CURVE_SQL = r"""
WITH o AS (SELECT order_id, runner_id, try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') AS pickup,
                  TRY_CAST(nullif(regexp_extract(trim(distance), '^([0-9]+(\.[0-9]+)?)', 1), '') AS DOUBLE) AS km,
                  TRY_CAST(nullif(regexp_extract(trim(duration), '^([0-9]+)', 1), '') AS INT) AS minutes
           FROM (SELECT DISTINCT * FROM runner_orders) WHERE cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null')),
r AS (SELECT order_id, arg_max(rating, rated_at) AS rating FROM ratings WHERE rating BETWEEN 1 AND 5 GROUP BY 1)
SELECT CAST((CAST(pickup AS DATE) - registration_date) // 30 AS INT) AS months, count(DISTINCT runner_id) AS runners, count(*) AS orders,
       count(rating) AS rated, avg(CASE WHEN minutes > 0 THEN km / minutes * 60 END) AS mean_speed_kmh, avg(rating) AS mean_rating
FROM o JOIN runners USING (runner_id) LEFT JOIN r USING (order_id) WHERE CAST(pickup AS DATE) >= registration_date GROUP BY 1
"""


AS_OF = "2025-06-17 00:00:00"


def demand_forecast(customer_orders: DataFrame, as_of: str = AS_OF, days: int = 14, weeks: int = 8) -> DataFrame:
    """Pizzas expected in each hour of the ``days`` from ``as_of``, learnt from the ``weeks`` before it.

    An hour's expectation is the mean, plus what its hour of the day, its
    weekday and the two together add. Each of these counts only as far as it
    varies more than chance would make it, so quiet shops are not forecast from
    noise. Later orders have no influence; a shorter history is used as it is.
    """
    spark, start = customer_orders.sparkSession, F.lit(as_of).cast("timestamp_ntz")
    known = customer_orders.where(F.col("order_time") < start)
    past = known.agg(F.floor(F.timestamp_diff("DAY", F.min("order_time"), start) / 7)).first()[0]
    weeks = max(1, min(weeks, past or 0))
    recent = known.where(F.col("order_time") >= F.timestamp_add("DAY", F.lit(-7 * weeks), start))
    counts = recent.groupBy(F.weekday("order_time").alias("weekday"), F.hour("order_time").alias("hour")).agg(F.count(F.lit(1)).alias("units"))

    # One row for each hour of the week.
    cells = spark.range(7 * 24).select(F.floor(F.col("id") / 24).cast("int").alias("weekday"), (F.col("id") % 24).cast("int").alias("hour"))
    cells = cells.join(counts, ["weekday", "hour"], "left").withColumn("units", F.coalesce("units", F.lit(0)) / weeks)
    every = Window.partitionBy()
    cells = cells.withColumn("mean", F.avg("units").over(every))
    cells = cells.withColumn("of_hour", F.avg("units").over(Window.partitionBy("hour")) - F.col("mean"))
    cells = cells.withColumn("of_weekday", F.avg("units").over(Window.partitionBy("weekday")) - F.col("mean"))
    cells = cells.withColumn("of_both", F.col("units") - F.col("mean") - F.col("of_hour") - F.col("of_weekday"))
    expected = F.col("mean")
    for effect, hours in (("of_hour", 7 * weeks), ("of_weekday", 24 * weeks), ("of_both", weeks)):
        by_chance = F.try_divide(F.col("mean") / hours, F.var_pop(effect).over(every))
        expected += F.col(effect) * F.greatest(1 - F.coalesce(by_chance, F.lit(1.0)), F.lit(0.0))
    cells = cells.select("weekday", "hour", F.greatest(expected, F.lit(0.0)).alias("expected_units"))

    ahead = spark.range(24 * days).select(F.timestamp_add("HOUR", F.col("id").cast("int"), start).alias("hour_start"))
    ahead = ahead.withColumns({"weekday": F.weekday("hour_start"), "hour": F.hour("hour_start")})
    return ahead.join(cells, ["weekday", "hour"]).select("hour_start", "expected_units")


def demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_forecast(_co(spark, data_dir))

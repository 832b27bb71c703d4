"""Retail sales jobs: totals, percentiles, product tree shares, baskets.

Inputs:

* ``lines`` one row per transaction line: txn_id, product (name), qty,
  price, discount (a whole percent), and where needed member (boolean),
  category and segment; identical lines count separately;
* a product tree as an adjacency list (id, parent_id, level_text,
  level_name) with style prices, for the flat product dimension.

Revenue is ``qty * price`` before discount; the discount given is
``revenue * discount / 100``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.numeric import percent, trunc_div
from tessera.operators.extremes import rows_at_max
from tessera.operators.itemsets import itemset_counts, top_itemsets
from tessera.operators.percentiles import approx_percentiles
from tessera.operators.positions import interpolated_percentiles
from tessera.operators.ranking import top_k

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def _revenue() -> F.Column:
    return (F.col("qty") * F.col("price")).cast("long")


def overview(lines: DataFrame) -> DataFrame:
    """Units, revenue, discount, transactions, basket size and discount per transaction."""
    per_txn = lines.groupBy("txn_id").agg(
        F.sum("qty").alias("q"),
        F.sum(_revenue()).alias("r"),
        F.sum(_revenue() * F.col("discount")).alias("d100"),
        F.count_distinct("product").alias("p"),
    )
    agg = per_txn.agg(
        F.sum("q").cast("long").alias("quantity"),
        F.sum("r").cast("long").alias("revenue"),
        (F.sum("d100") / 100.0).alias("discount"),
        F.count(F.lit(1)).alias("transactions"),
        trunc_div(F.sum("p"), F.count(F.lit(1))).alias("basket_size"),
    )
    return agg.withColumn("mean_discount", F.col("discount") / F.col("transactions"))


def transaction_revenue(lines: DataFrame) -> DataFrame:
    return lines.groupBy("txn_id").agg(F.sum(_revenue()).alias("revenue"))


def revenue_quartiles(lines: DataFrame) -> DataFrame:
    """Exact interpolated quartiles of revenue per transaction."""
    return interpolated_percentiles(transaction_revenue(lines), "revenue", QUARTILES)


def revenue_quartiles_approx(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Sketch-based quartiles of revenue per transaction (rank error ~1/accuracy)."""
    out = approx_percentiles(transaction_revenue(lines), [], "revenue", QUARTILES, accuracy)
    return out.select(*[F.col(n).cast("double").alias(n) for n in QUARTILES])


def member_split(lines: DataFrame) -> DataFrame:
    """Transactions and mean transaction revenue for members and non-members."""
    per_txn = lines.groupBy("member", "txn_id").agg(F.sum(_revenue()).alias("r"))
    per = per_txn.groupBy("member").agg(F.count(F.lit(1)).alias("transactions"), F.sum("r").alias("_r"))
    return per.select(
        "member",
        "transactions",
        percent("transactions", F.sum("transactions").over(Window.partitionBy()), places=1).alias("percent"),
        trunc_div("_r", "transactions").alias("mean_revenue"),
    )


def top_products(lines: DataFrame, k: int = 3) -> DataFrame:
    per = lines.groupBy("product").agg(F.sum(_revenue()).alias("revenue"))
    return top_k(per, [F.desc("revenue"), F.asc("product")], k).select(
        F.col("rank").cast("int").alias("rank"), "product", "revenue"
    )


def level_totals(lines: DataFrame) -> DataFrame:
    """Quantity, revenue and discount per category and per (category, segment)."""
    per_seg = lines.groupBy("category", "segment").agg(
        F.sum("qty").cast("long").alias("quantity"),
        F.sum(_revenue()).alias("revenue"),
        F.sum(_revenue() * F.col("discount")).alias("d100"),
    )
    seg = per_seg.select(F.lit("segment").alias("level"), "category", "segment", "quantity", "revenue", "d100")
    cat = per_seg.groupBy("category").agg(
        F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue"), F.sum("d100").alias("d100")
    ).select(F.lit("category").alias("level"), "category", F.lit(None).cast("string").alias("segment"), "quantity", "revenue", "d100")
    both = cat.unionByName(seg)
    return both.select("level", "category", "segment", "quantity", "revenue", (F.col("d100") / 100.0).alias("discount"))


def level_leaders(lines: DataFrame) -> DataFrame:
    """Best-selling product by quantity in each category and each segment, ties kept."""
    per = lines.groupBy("category", "segment", "product").agg(
        F.sum("qty").cast("long").alias("quantity"), F.sum(_revenue()).alias("revenue")
    )
    seg = per.withColumn("level", F.lit("segment"))
    cat = per.groupBy("category", "product").agg(
        F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue")
    ).select("category", F.lit(None).cast("string").alias("segment"), "product", "quantity", "revenue").withColumn(
        "level", F.lit("category")
    )
    leaders = rows_at_max(seg, ["category", "segment"], "quantity").unionByName(rows_at_max(cat, ["category"], "quantity"))
    return leaders.select("level", "category", "segment", "product", "quantity", "revenue")


def revenue_shares(lines: DataFrame) -> DataFrame:
    """Product share of segment, segment share of category, category share of all revenue."""
    prod = lines.groupBy("category", "segment", "product").agg(F.sum(_revenue()).alias("revenue"))
    seg = prod.groupBy("category", "segment").agg(F.sum("revenue").alias("revenue"))
    cat = seg.groupBy("category").agg(F.sum("revenue").alias("revenue"))
    p = prod.join(seg.withColumnRenamed("revenue", "_parent"), ["category", "segment"]).select(
        F.lit("product").alias("level"), "category", "segment", "product", "revenue", percent("revenue", "_parent").alias("percent")
    )
    s = seg.join(cat.withColumnRenamed("revenue", "_parent"), "category").select(
        F.lit("segment").alias("level"), "category", "segment", F.lit(None).cast("string").alias("product"),
        "revenue", percent("revenue", "_parent").alias("percent"),
    )
    c = cat.select(
        F.lit("category").alias("level"), "category", F.lit(None).cast("string").alias("segment"),
        F.lit(None).cast("string").alias("product"), "revenue",
        percent("revenue", F.sum("revenue").over(Window.partitionBy())).alias("percent"),
    )
    return p.unionByName(s).unionByName(c)


def penetration(lines: DataFrame) -> DataFrame:
    """Share of transactions that contain each product."""
    pairs = lines.select("txn_id", "product").distinct()
    total = lines.agg(F.count_distinct("txn_id")).scalar()
    per = pairs.groupBy("product").agg(F.count(F.lit(1)).alias("transactions"))
    return per.withColumn("percent", percent("transactions", total))


def top_combination(lines: DataFrame, size: int = 3) -> DataFrame:
    """The most frequent combination(s) of ``size`` distinct products in one transaction."""
    best = top_itemsets(lines.select("txn_id", "product"), "txn_id", "product", size)
    return best.select(*[F.col("combo")[i].alias(f"product_{i + 1}") for i in range(size)], F.col("baskets").alias("transactions"))


def flatten_hierarchy(hierarchy: DataFrame, prices: DataFrame) -> DataFrame:
    """Flat product dimension from a three-level tree (category > segment > style) and style prices.

    The name is ``style segment - category``. Two self joins climb the tree.
    """
    style = hierarchy.where(F.col("level_name") == "Style").select(
        F.col("id").alias("style_id"), F.col("parent_id").alias("segment_id"), F.col("level_text").alias("style_name")
    )
    segment = hierarchy.where(F.col("level_name") == "Segment").select(
        F.col("id").alias("segment_id"), F.col("parent_id").alias("category_id"), F.col("level_text").alias("segment_name")
    )
    category = hierarchy.where(F.col("level_name") == "Category").select(
        F.col("id").alias("category_id"), F.col("level_text").alias("category_name")
    )
    tree = style.join(segment, "segment_id").join(category, "category_id")
    flat = prices.join(tree, prices["id"] == tree["style_id"])
    name = F.concat_ws(" ", "style_name", "segment_name", F.lit("-"), "category_name")
    return flat.select(
        "product_id", "price", name.alias("product_name"), "category_id", "segment_id", "style_id",
        "category_name", "segment_name", "style_name",
    )


def also_bought(lines: DataFrame, k: int = 5) -> DataFrame:
    """For each product, the ``k`` others most often in the same transaction, ties kept.

    ``percent`` is the share of the product's transactions that hold the other
    one, and ``lift`` that share against the other's share of all transactions.
    """
    bought = lines.select("txn_id", "product").distinct()
    pairs = itemset_counts(bought, "txn_id", "product", 2)
    one, two = F.col("combo")[0], F.col("combo")[1]
    sides = [F.struct(a.alias("product"), b.alias("other_product"), F.col("baskets").alias("together")) for a, b in ((one, two), (two, one))]
    ranked = pairs.select(F.inline(F.array(*sides))).withColumn("rank", F.rank().over(Window.partitionBy("product").orderBy(F.desc("together"))))
    each = bought.groupBy("product").agg(F.count(F.lit(1)).alias("with"))
    every = bought.agg(F.count_distinct("txn_id")).scalar()
    best = ranked.where(F.col("rank") <= k).join(each, "product").join(each.toDF("other_product", "with_other"), "other_product")
    best = best.withColumn("percent", F.col("together") * 100.0 / F.col("with"))
    return best.select("product", "other_product", "rank", "together", "percent", (F.col("percent") / (F.col("with_other") * 100.0 / every)).alias("lift"))

"""Frequent itemsets of a fixed size within baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.extremes import rows_at_max


def basket_combinations(baskets: DataFrame, items: str, size: int) -> DataFrame:
    """Explode each basket's sorted distinct item array into its ``size``-item combinations.

    Output column ``combo`` is an array of ``size`` items in ascending order.
    Combinations are generated by index arithmetic inside the JVM, and a
    basket smaller than ``size`` yields none.
    """
    if size < 1:
        raise ValueError("size must be at least 1")
    arr = F.col(items)
    n = F.size(arr)

    def build(depth: int, start, chosen: list):
        # indexes of the next item run from ``start`` to n - (size - depth)
        last = n - (size - depth)
        if depth == size - 1:
            return F.transform(F.sequence(start, last), lambda k: F.array(*chosen, F.element_at(arr, k + 1)))
        return F.flatten(
            F.transform(F.sequence(start, last), lambda k: build(depth + 1, k + 1, [*chosen, F.element_at(arr, k + 1)]))
        )

    return baskets.where(n >= size).select(F.explode(build(0, F.lit(0), [])).alias("combo"))


def _combination_counts(pairs: DataFrame, basket: str, item: str, size: int) -> DataFrame:
    baskets = pairs.groupBy(basket).agg(F.array_sort(F.collect_set(item)).alias("_items"))
    combos = basket_combinations(baskets, "_items", size)
    return combos.groupBy("combo").agg(F.count(F.lit(1)).alias("baskets"))


def itemset_counts(pairs: DataFrame, basket: str, item: str, size: int) -> DataFrame:
    """Number of baskets containing each ``size``-item combination.

    ``pairs`` holds (basket, item) rows; repeats within a basket count once.
    Counting is a partial aggregation on the combination key. Every basket
    counts, whatever its size.
    """
    distinct_pairs = pairs.where(F.col(item).isNotNull()).select(basket, item).distinct()
    return _combination_counts(distinct_pairs, basket, item, size)


def top_itemsets(pairs: DataFrame, basket: str, item: str, size: int, leaders: int = 20) -> DataFrame:
    """The ``size``-item combination(s) found in the most baskets, with that count; exact.

    A combination's count is at most the basket count of each of its items.
    The best combination among the ``leaders`` items with the most rows gives a
    lower bound on the best count, at a cost that no basket can exceed; items
    in fewer baskets than that cannot belong to a best combination, so the
    exact count leaves them out. Any leaders give a valid bound, so their rows
    are counted without a shuffle that removes repeats.
    """
    pairs = pairs.where(F.col(item).isNotNull()).select(basket, item)
    first = pairs.groupBy(item).agg(F.count(basket).alias("_n")).orderBy(F.desc("_n"), item).limit(leaders).select(item)
    # A basket's items are collected as a set, so the combinations need no distinct pairs.
    bound = _combination_counts(pairs.join(first, item, "left_semi"), basket, item, size).agg(F.max("baskets")).scalar()
    support = pairs.distinct().groupBy(item).agg(F.count(F.lit(1)).alias("_s"))
    useful = support.where(F.col("_s") >= F.coalesce(bound, F.lit(1))).select(item)
    return rows_at_max(_combination_counts(pairs.join(useful, item, "left_semi"), basket, item, size), [], "baskets")

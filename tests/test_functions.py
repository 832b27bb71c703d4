"""Hand-made cases for the shared column expressions."""

import datetime as dt
import itertools
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.functions.calendar import minutes_crossed, month_year_date
from tessera.functions.numeric import percent, ratio_round, round_half_away, trunc_div
from tessera.functions.text import clear_missing, id_list, leading_decimal, leading_integer
from tessera.operators.itemsets import basket_combinations


def _one(spark, rows, schema, *cols):
    return [tuple(r) for r in spark.createDataFrame(rows, schema).select(*cols).collect()]


def test_trunc_div_truncates_toward_zero(spark):
    out = _one(spark, [(-7, 2), (7, 2), (5, 0)], "a long, b long", trunc_div("a", "b"))
    assert out == [(-3,), (3,), (None,)]


def test_ratio_round_is_half_away_from_zero(spark):
    rows = [(1, 8), (-1, 8), (2, 3), (1, 0), (1005, 1000)]
    out = _one(spark, rows, "n long, d long", ratio_round("n", "d", 2))
    assert out == [(0.13,), (-0.13,), (0.67,), (None,), (1.01,)]
    assert _one(spark, [(1, 3)], "n long, d long", percent("n", "d"))[0][0] == 33.33


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**6)), min_size=1, max_size=20))
def test_ratio_round_matches_decimal_arithmetic(spark, pairs):
    got = [r[0] for r in _one(spark, pairs, "n long, d long", ratio_round("n", "d", 2))]
    for (n, d), g in zip(pairs, got):
        q = (Decimal(abs(n)) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert g == float(q if n >= 0 else -q)


def test_round_half_away_treats_binary_noise_as_its_decimal(spark):
    out = _one(spark, [(6.25 / 2.0,), (1.005,), (-2.675,)], "x double", round_half_away("x", 2))
    assert out == [(3.13,), (1.01,), (-2.68,)]


def test_missing_tokens_and_id_lists(spark):
    # made-up modifier text covering the spellings of "no value"
    rows = [("4",), ("2, 6",), ("1,5",), ("3 , 7",), (" 12",), ("null",), (" Null ",), ("",), (None,), ("x, 2, 2",)]
    out = _one(spark, rows, "t string", clear_missing("t").alias("c"), id_list(clear_missing("t")).alias("ids"))
    assert [r[1] for r in out] == [[4], [2, 6], [1, 5], [3, 7], [12], None, None, None, None, [2]]
    assert [r[0] for r in out][5:9] == [None, None, None, None]


def test_numbers_with_units(spark):
    rows = [("12.4km",), ("6 km",), ("23.3KM",), ("18.9",), ("null",), ("km",), (None,)]
    assert [r[0] for r in _one(spark, rows, "t string", leading_decimal("t"))] == [12.4, 6.0, 23.3, 18.9, None, None, None]
    rows = [("32 minutes",), ("15mins",), ("20 minute",), ("40",), ("0",), ("",)]
    assert [r[0] for r in _one(spark, rows, "t string", leading_integer("t"))] == [32, 15, 20, 40, 0, None]


def test_minutes_crossed_counts_boundaries(spark):
    rows = [(dt.datetime(2024, 1, 1, 10, 0, 59), dt.datetime(2024, 1, 1, 10, 1, 0)),
            (dt.datetime(2024, 1, 1, 10, 0, 0), dt.datetime(2024, 1, 1, 11, 30, 59))]
    out = _one(spark, rows, "a timestamp_ntz, b timestamp_ntz", minutes_crossed("a", "b"))
    assert out == [(1,), (90,)]


def test_month_year_text(spark):
    out = _one(spark, [("07-2023",), ("7-2024",), ("13-2024",), (None,), ("2024-07",)], "t string", month_year_date("t"))
    assert out == [(dt.date(2023, 7, 1),), (dt.date(2024, 7, 1),), (None,), (None,), (None,)]


def test_basket_combinations_match_itertools(spark):
    baskets = [(["a"],), (["a", "b", "c"],), (["a", "b", "c", "d", "e"],), ([],)]
    df = spark.createDataFrame(baskets, "items array<string>")
    for size in (1, 2, 3):
        got = sorted(tuple(r[0]) for r in basket_combinations(df, "items", size).collect())
        want = sorted(c for b in baskets for c in itertools.combinations(b[0], size))
        assert got == want


def test_top_itemsets_pruning_is_exact_with_a_huge_basket(spark):
    from collections import Counter

    from tessera.operators.itemsets import top_itemsets

    # made-up baskets: many small ones and one basket holding 80 items
    rows = []
    for b in range(40):
        rows += [(b, "a"), (b, "b"), (b, "c" if b % 2 else "d"), (b, f"x{b % 5}")]
    rows += [(1000, f"y{i}") for i in range(77)] + [(1000, "a"), (1000, "b"), (1000, "c")]
    pairs = spark.createDataFrame(rows, "basket int, item string")
    got = sorted((tuple(r["combo"]), r["baskets"]) for r in top_itemsets(pairs, "basket", "item", 3, leaders=5).collect())
    baskets: dict[int, set] = {}
    for b, i in rows:
        baskets.setdefault(b, set()).add(i)
    counts = Counter(c for items in baskets.values() for c in itertools.combinations(sorted(items), 3))
    best = max(counts.values())
    assert got == sorted((c, n) for c, n in counts.items() if n == best)


def test_top_itemsets_with_repeats_nulls_and_ties(spark):
    from tessera.operators.itemsets import top_itemsets

    # made-up baskets: repeated and missing items, one basket without a key, and two pairs at the top
    rows = [(1, "a"), (1, "b"), (1, "b"), (2, "a"), (2, "b"), (2, None), (3, "c"), (3, "d"), (None, "c"), (None, "d"), (None, "d"), (4, "e")]
    rows += [(5, "e")] * 9
    pairs = spark.createDataFrame(rows, "basket int, item string")
    for leaders in (1, 2, 20):
        got = sorted((*r["combo"], r["baskets"]) for r in top_itemsets(pairs, "basket", "item", 2, leaders).collect())
        assert got == [("a", "b", 2), ("c", "d", 2)]
    assert top_itemsets(pairs.where("basket > 3"), "basket", "item", 2).collect() == []
    assert top_itemsets(pairs.limit(0), "basket", "item", 2).collect() == []


def test_rows_at_the_overall_maximum_group_their_input_once(spark):
    from tessera.operators.extremes import rows_at_max

    counts = spark.createDataFrame([("a",), ("a",), ("b",), ("b",), ("c",)], "item string").groupBy("item").count()
    best = rows_at_max(counts, [], "count")
    assert sorted(tuple(r) for r in best.collect()) == [("a", 2), ("b", 2)]
    final = best._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("- Exchange hashpartitioning(item") == 1 and "ReusedExchange" in final and "Subquery" not in final
    values = spark.createDataFrame([(1, None), (2, None)], "id int, value int")
    assert rows_at_max(values, [], "value").collect() == []
    assert [r["id"] for r in rows_at_max(values.unionByName(spark.createDataFrame([(3, 5)], values.schema)), [], "value").collect()] == [3]


def test_week_numbers_by_week_start(spark):
    import datetime as dt

    from tessera.functions.calendar import week_of_year

    # 2021-01-01 is a Friday; 2021-01-03 a Sunday; 2021-01-04 a Monday
    dates = [(dt.date(2021, 1, 1),), (dt.date(2021, 1, 3),), (dt.date(2021, 1, 4),), (dt.date(2021, 1, 8),)]
    df = spark.createDataFrame(dates, "d date")
    out = [tuple(r) for r in df.select(*(week_of_year("d", m) for m in ("sunday", "monday", "blocks"))).collect()]
    assert out == [(1, 1, 1), (2, 1, 1), (2, 2, 1), (2, 2, 2)]


def _py_day_first(text):
    import re

    if text is None:
        return None
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})", text.strip(" "))
    if not m:
        return None
    d, mo, yy = (int(g) for g in m.groups())
    try:
        return dt.date(2000 + yy if yy < 50 else 1900 + yy, mo, d)
    except ValueError:
        return None


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 32), st.integers(0, 13), st.integers(0, 99), st.sampled_from(["", " ", "0"])), min_size=1, max_size=25))
def test_day_first_dates_match_python(spark, parts):
    from tessera.functions.calendar import day_first_date

    texts = [f"{pad}{d}/{m}/{yy:02d} " if pad != "0" else f"{d:02d}/{m:02d}/{yy:02d}" for d, m, yy, pad in parts]
    got = [r[0] for r in _one(spark, [(t,) for t in texts], "t string", day_first_date("t"))]
    assert got == [_py_day_first(t) for t in texts]


def _py_ids(text):
    if text is None or text.strip(" ").lower() in ("", "null"):
        return None
    pieces = [p.strip(" ") for p in text.split(",")]
    # ids beyond the 32-bit range are not topping ids and are dropped
    ids = sorted({int(p) for p in pieces if p.isdigit() and p.isascii() and int(p) < 2**31})
    return ids or None


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789, nulNUL", max_size=12)), min_size=1, max_size=25))
def test_id_lists_match_python(spark, texts):
    got = [r[0] for r in _one(spark, [(t,) for t in texts], "t string", id_list(clear_missing("t")))]
    assert got == [_py_ids(t) for t in texts]


def test_nearest_events_directions_and_ties(spark):
    from tessera.operators.asof import nearest_events

    d = dt.date
    events = spark.createDataFrame(
        [(1, d(2024, 1, 1), "a"), (1, d(2024, 1, 5), "b"), (1, d(2024, 1, 5), "c"), (1, d(2024, 1, 9), "d"), (2, d(2024, 1, 1), "e")],
        "k int, t date, v string",
    )
    anchors = spark.createDataFrame([(1, d(2024, 1, 5)), (3, d(2024, 1, 1))], "k int, at date")

    def got(direction, inclusive):
        out = nearest_events(events, anchors, "k", "t", "at", direction, inclusive)
        return sorted(r["v"] for r in out.collect())

    assert got("forward", True) == ["b", "c"]
    assert got("forward", False) == ["d"]
    assert got("backward", True) == ["b", "c"]
    assert got("backward", False) == ["a"]


def test_itemset_counts_match_brute_force(spark):
    from collections import Counter

    from tessera.operators.itemsets import itemset_counts

    # made-up baskets with a repeated item and a basket too small for pairs
    rows = [(1, "a"), (1, "b"), (1, "b"), (1, "c"), (2, "a"), (2, "c"), (3, "a"), (4, "b"), (4, "c"), (4, None)]
    got = {tuple(r["combo"]): r["baskets"] for r in itemset_counts(spark.createDataFrame(rows, "basket int, item string"), "basket", "item", 2).collect()}
    baskets: dict[int, set] = {}
    for b, i in rows:
        if i is not None:
            baskets.setdefault(b, set()).add(i)
    assert got == dict(Counter(c for items in baskets.values() for c in itertools.combinations(sorted(items), 2)))


def test_percent_is_exact_for_huge_sums(spark):
    from tessera.functions.numeric import percent, ratio_round

    huge = spark.createDataFrame([(5 * 10**17, 10**18), (10**18, 3), (-(10**18), 10**18)], "a long, b long")
    rows = huge.limit(1).select(percent("a", "b").alias("p"), ratio_round("b", "a").alias("r")).collect()
    assert [tuple(r) for r in rows] == [(50.0, 2.0)]
    assert huge.where("a < 0").select(percent("a", "b")).first()[0] == -100.0

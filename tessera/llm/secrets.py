"""Credentials in texts, also those that only their surroundings give away.

Strong patterns are reported wherever they match. Weak ones (logins, unnamed
keys, service addresses) are common in harmless text; they are reported only if
the part that completes them, such as a secret for a login, lies within
``SCOPE`` code points. That is an interval join of the parts of each text, done
with range windows, so no pairs are made.

Only built-in SQL functions run here. Positions are code points from 0, ends
excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCOPE = 200
#: In the order in which spans that start together are listed: kind, pattern, the group whose length counts, that least length, role.
STRONG = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, "secret"),
    ("access", r"AKIA[A-Z0-9]+", 0, 20, "identity"),
    ("hex", r"[0-9a-f]{24,}", 0, 24, "secret"),
)
WEAK = (
    ("login", r"""(?i)\b(user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]+)""", 2, 3, "identity"),
    ("key", r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])", 0, 40, "secret"),
    ("endpoint", r"""https?://[^\s"'<>]+""", 0, 12, "endpoint"),
)
KINDS = STRONG + WEAK


def scan(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: all) of every row, and its ``secrets``: an array of (start, place, end, kind).

    Sorted by start, then kind. Matches of a kind don't overlap, those of
    different kinds may. Null and empty texts have none; repeated rows stay.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != "secrets"]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*keep).alias("kept"), F.coalesce(text_col, F.lit("")).alias("text"))
    for kind, pattern, *_ in KINDS:
        rows = rows.withColumn(f"is_{kind}", F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
    parts = [_parts(place, kind, pattern, group, least) for place, (kind, pattern, group, least, _) in enumerate(KINDS)]
    # The row's columns go with its first part only.
    parts = rows.select("row", "kept", F.posexplode_outer(F.concat(*parts)).alias("n", "part"))
    parts = parts.select("row", F.when(F.coalesce("n", F.lit(0)) == 0, F.col("kept")).alias("kept"), "part.*").repartition("row")

    order = Window.partitionBy("row", "place").orderBy("nth")
    before = F.sum("gap").over(order) + F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    near = Window.partitionBy("row").orderBy("start").rangeBetween(-SCOPE, SCOPE)
    role = {r: F.col("place").isin([i for i, k in enumerate(KINDS) if k[4] == r]) & F.col("long") for r in ("secret", "identity", "endpoint")}
    beside = {r: F.coalesce(F.max(c).over(near), F.lit(False)) for r, c in role.items()}
    linked = F.when(role["secret"], beside["identity"] | beside["endpoint"]).otherwise(beside["secret"])
    spans = parts.withColumn("start", before.cast("int")).withColumn("found", F.col("long") & ((F.col("place") < len(STRONG)) | linked))
    span = F.when(F.col("found"), F.struct("start", "place", (F.col("start") + F.col("size")).alias("end"), "kind"))
    out = spans.groupBy("row").agg(F.first("kept", ignorenulls=True).alias("kept"), F.array_sort(F.collect_list(span)).alias("secrets"))
    return out.select("kept.*", "secrets")


def _parts(place: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Matches of one kind in a text: which one, code points since the last, length, and whether it is long enough."""
    matches = F.col(f"is_{kind}")
    measured = F.regexp_extract_all("text", F.lit(pattern), F.lit(group)) if group else matches
    gaps = F.split("text", pattern, -1)
    all_parts = F.transform(
        F.arrays_zip(matches.alias("match"), measured.alias("measured"), F.slice(gaps, 1, F.size(matches)).alias("gap")),
        lambda x, i: F.struct(
            F.lit(place).alias("place"), F.lit(kind).alias("kind"), i.alias("nth"), F.char_length(x["gap"]).alias("gap"),
            F.char_length(x["match"]).alias("size"), (F.char_length(x["measured"]) >= least).alias("long"),
        ),
    )
    return F.when(F.size(matches) > 0, all_parts).otherwise(F.array().cast("array<struct<place:int,kind:string,nth:int,gap:int,size:int,long:boolean>>"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """The same rows with every found credential replaced by ``mark``; overlapping ones by one mark."""
    text = F.col(text_col)

    def add(done: Column, s: Column) -> Column:
        piece = F.concat(done["text"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mark))
        grown = F.struct(F.when(s["start"] >= done["at"], piece).otherwise(done["text"]).alias("text"), F.greatest(done["at"], s["end"]).alias("at"))
        return grown

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    clean = F.aggregate("secrets", start, add, lambda x: F.concat(x["text"], F.substring(text, x["at"] + 1, F.char_length(text))))
    found = scan(docs, text_col)
    return found.withColumn(text_col, F.when(F.size("secrets") > 0, clean).otherwise(text)).select(*[c for c in docs.columns if c != "secrets"])

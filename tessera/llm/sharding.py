"""Even shards of a corpus in which equal texts stay together.

Longest processing time first: groups sorted by size go, one after another, to
the shard with the least load, kept in a heap. Only groups larger than a fixed
share of the corpus are placed one by one (there can be no more than the
inverse of that share); smaller ones travel in bundles of falling size, so the
heap sees a bounded number of items however many groups there are, and the last
and smallest bundles level the shards.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A group above 1 / (shards * SINGLE) of all bytes is placed on its own.
SINGLE = 256
#: Bundles per shard and level; each level holds a tenth of the level before.
BUNDLES, LEVELS = 64, 4
#: Mean rows of the cells in which slots are counted.
CELL_ROWS = 2000


def place(sizes: list[tuple[str, int]], shards: int) -> dict[str, int]:
    """Shard of each (name, size): largest first, each to the least loaded shard; ties by name and shard number."""
    loads = [(0, s) for s in range(shards)]
    placed = {}
    for name, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        placed[name] = shard
    return placed


def shard(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text", overhead: int = 8) -> DataFrame:
    """Put every row into a shard: (id, size, text_crc32, shard, slot).

    A row's size is the UTF-8 length of its text (null: none) plus
    ``overhead``; ``slot`` numbers the rows of a shard from 0 without gaps.
    Null and empty texts form one group. Repeated rows are separate rows. A
    group larger than an even share fills a shard by itself as far as it must.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.md5(text.cast("binary")).alias("text_key"),
    ).checkpoint()

    # Position in [0, 1) by hash: nine tenths of it to the first level, nine tenths of the rest to the next.
    hashed = F.xxhash64("text_key")
    at = F.pmod(hashed, F.lit(10**6)) / 10**6
    level = F.least(F.floor(-F.log10(1 - at)), F.lit(LEVELS - 1))
    bundle = F.concat_ws("-", level, F.pmod(F.shiftright(hashed, 24), F.lit(shards * BUNDLES)))

    groups = rows.groupBy("text_key").agg(F.sum("size").alias("size"))
    n_rows, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    alone = F.col("size") * (shards * SINGLE) > total
    single = groups.where(alone)
    rest = groups.where(~alone).groupBy(bundle.alias("name")).agg(F.sum("size").alias("size"))
    named = single.select(F.col("text_key").alias("name"), "size").unionByName(rest)
    placed = place([(r["name"], r["size"]) for r in named.collect()], shards)
    home = spark.createDataFrame(list(placed.items()), "name string, shard int")

    # The table of homes has at most shards * (SINGLE + BUNDLES * LEVELS) rows.
    own = F.broadcast(home.withColumnsRenamed({"name": "text_key", "shard": "own"}))
    shared = F.broadcast(home.withColumnsRenamed({"name": "bundle", "shard": "shared"}))
    cells = max(1, -(-n_rows // (CELL_ROWS * shards)))
    dealt = (
        rows.join(own, "text_key", "left")
        .withColumn("bundle", bundle)
        .join(shared, "bundle", "left")
        .select("id", "size", "text_crc32", F.coalesce("own", "shared").alias("shard"), F.pmod(F.xxhash64("id", "text_crc32"), F.lit(cells)).alias("cell"))
    )
    return number(dealt).withColumnRenamed("id", id_col)


def number(dealt: DataFrame) -> DataFrame:
    """Gapless slots per shard, counted cell by cell so that no task holds a whole shard."""
    counts = dealt.groupBy("shard", "cell").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("shard", "cell").orderBy("id", "size", "text_crc32")
    slot = (F.row_number().over(inside) - 1 + F.col("start")).cast("long")
    return dealt.join(starts, ["shard", "cell"]).select("id", "size", "text_crc32", "shard", slot.alias("slot"))

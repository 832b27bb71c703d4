"""SimHash fingerprints of whole texts, and search by Hamming distance.

A text's terms are its word pairs (a one-word text has that word), weighted by
how often they occur. Each term's 128 hash bits vote +1 or -1 per bit; the
signs are the fingerprint, written as 32 hex digits. Equal texts have equal
fingerprints; a text without words has all zeros.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import mix, shingle_hashes, slices, word_hashes

BITS = 128


def simhash(texts: pa.Array) -> np.ndarray:
    """One row of 16 bytes per text."""
    terms, offsets = shingle_hashes(*word_hashes(texts), 2)
    out = np.zeros((len(texts), BITS), bool)
    for lane in range(BITS // 64):
        bits = np.unpackbits(mix(terms + np.uint64(lane)).view(np.uint8).reshape(-1, 8), axis=1)
        for i, (a, b) in enumerate(zip(offsets, offsets[1:])):
            if b > a:
                out[i, 64 * lane : 64 * lane + 64] = 2 * bits[a:b].sum(axis=0, dtype=np.int64) > b - a
    return np.packbits(out, axis=1)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal bits, row by row."""
    return 1 - np.bitwise_count(a ^ b).sum(axis=1) / BITS


def fingerprint(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint) of every row; a null text counts as empty."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([b.column("id"), [x.tobytes().hex() for x in simhash(b.column("text"))]], ["id", "fingerprint"])

    kind = dict(docs.dtypes)[id_col]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, fingerprint string").withColumnRenamed("id", id_col)


def within_radius(stored: DataFrame, queries: DataFrame, radius: int, blocks: int | None = None) -> DataFrame:
    """All pairs of distinct fingerprints (``query``, ``found``, ``distance``) at most ``radius`` bits apart.

    Fingerprints are cut into ``blocks`` blocks (``radius`` + 3 by default).
    Differing bits touch at most ``radius`` of them, so some choice of the
    other blocks agrees exactly: one table per choice, joined on those blocks.
    Both inputs need a ``fingerprint`` column; rows without one match nothing.
    """
    blocks = blocks or radius + 3
    digits = BITS // 4
    if not 0 <= radius < blocks <= digits:
        raise ValueError("need 0 <= radius < blocks <= hex digits")
    cuts = [digits * i // blocks for i in range(blocks + 1)]

    def tables(df: DataFrame, name: str) -> DataFrame:
        keys = [
            F.xxhash64(F.lit(t), *[F.substring(name, cuts[i] + 1, cuts[i + 1] - cuts[i]) for i in chosen])
            for t, chosen in enumerate(combinations(range(blocks), blocks - radius))
        ]
        prints = df.select(F.col("fingerprint").alias(name)).where(F.col(name).isNotNull()).distinct()
        return prints.select(name, F.explode(F.array(*keys)).alias("key"))

    def half(name: str, start: int):
        return F.conv(F.substring(name, start, 16), 16, -10).cast("long")

    distance = sum((F.bit_count(half("query", s).bitwiseXOR(half("found", s))) for s in (1, 17)), F.lit(0))
    pairs = tables(queries, "query").join(tables(stored, "found"), "key").withColumn("distance", distance)
    return pairs.where(F.col("distance") <= radius).select("query", "found", "distance").distinct()


def near_counts(prints: DataFrame, queried: Column, radius: int = 3) -> DataFrame:
    """Add ``n_near``: how many rows have a fingerprint at most ``radius`` bits from the row's own, itself included.

    Rows for which ``queried`` does not hold get null; they are found all the
    same. ``prints`` is a stored table with a ``fingerprint`` column.
    """
    copies = prints.groupBy("fingerprint").agg(F.count("*").alias("copies"))
    pairs = within_radius(copies, prints.where(queried), radius, radius + 2)
    near = pairs.join(copies.withColumnRenamed("fingerprint", "found"), "found").groupBy("query").agg(F.sum("copies").alias("n_near"))
    marked = prints.withColumn("query", F.when(queried, F.col("fingerprint")))
    return marked.join(near, "query", "left").select(*prints.columns, "n_near")


def edit_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How a fingerprint follows an edit that takes text from the next document.

    The last quarter of each text (code points, rounded down) gives way to the
    first as many code points of the next document by ascending id; the last
    document is followed by the first. Rows without an id come last, equal ids
    follow each other by text, and a null text counts as empty.

    Texts move once: they are dealt to ranges of ids, and the first document of
    each range is also sent to the range before it.
    """
    spark = docs.sparkSession
    kind = dict(docs.dtypes)[id_col]
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    key = F.coalesce(F.col("id").cast("long"), F.lit(2**63 - 1))
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = rows.select(F.percentile_approx(key, [i / parts for i in range(parts)], 100 * parts), F.min(key)).first()
    bounds = np.unique(np.array([*(cuts[0] or []), *(cuts[1:] if cuts[1] is not None else [])], np.int64))

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text", 16 << 20):
            keys = b.column("key").to_numpy()
            part = np.searchsorted(bounds, keys, "right") - 1
            first = np.flatnonzero(bounds[part] == keys)
            took = b.take(pa.array(np.concatenate((np.arange(len(keys)), first))))
            to = np.concatenate((part, (part[first] - 1) % len(bounds))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*took.columns, pa.array(to), pa.array(np.arange(len(to)) >= len(keys))], ["id", "text", "key", "part", "follows"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # waits for the document after it
        for b in slices(batches, "text"):
            t = pa.Table.from_batches([b] if last is None else [last, b]).combine_chunks()
            last = t.slice(t.num_rows - 1).to_batches()[0]
            texts = t.column("text").to_pylist()
            prints = simhash(t.column("text").chunk(0))
            n = t.num_rows - 1 - sum(t.column("follows").to_pylist()[:-1])
            if n <= 0:
                continue
            edited = [a[: len(a) - len(a) // 4] + z[: len(a) // 4] for a, z in zip(texts[:n], texts[1:])]
            after = simhash(pa.array(edited))
            yield pa.RecordBatch.from_arrays(
                [
                    t.column("id").slice(0, n).combine_chunks(),
                    pa.array([len(x) for x in texts[:n]], pa.int64()),
                    pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited]),
                    pa.array([x.tobytes().hex() for x in prints[:n]]),
                    pa.array([x.tobytes().hex() for x in after]),
                    pa.array(likeness(prints[:n], after)),
                    pa.array(likeness(prints[:n], prints[1 : n + 1])),
                ],
                ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )

    dealt = rows.withColumn("key", key).mapInArrow(deal, f"id {kind}, text string, key long, part int, follows boolean")
    out = (
        dealt.repartitionById(parts, "part")
        .sortWithinPartitions("follows", "key", "text")
        .select("id", "text", "follows")
        .mapInArrow(compare, f"id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    )
    return out.withColumnRenamed("id", id_col)

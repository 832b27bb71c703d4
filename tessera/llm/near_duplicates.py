"""Near-duplicate classes by weighted min-hashing of word shingles.

A text is a weighted set of five-word shingles: one plus the logarithm of a
shingle's count, times a damped inverse document frequency. Improved consistent
weighted sampling draws samples that agree between two texts with a
probability equal to their weighted Jaccard similarity. Texts that agree in a
band of samples are candidates; the similarity of each pair is then computed
from the texts themselves, and classes are the components of what passes.

Full inverse frequencies would hide near copies: what a large group of copies
shares is frequent just because it was copied. They are damped to between 0.8
and 1, and counted in a table of fixed size, which tells frequencies above
about a hundredth of the documents whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.graphs import components
from tessera.operators.tasks import gathered
from tessera.llm.texts import mix, shingle_hashes, slices, small, word_hashes

WIDTH = 5
BANDS, ROWS = 12, 4
#: Buckets of the document-frequency table, the share of documents at which damping sets in, and its depth.
COUNTERS, COMMON, DEPTH = 1 << 16, 0.01, 0.2
#: The first and last text of a band in two orders are those its other texts are compared with.
MASKS = (0, 0x5DEECE66D1CE4E5B)
#: Bits that choose variates; shingles sampled at a time, bits of the filter before a comparison, and texts to one copy of the text they are compared with.
TABLE_BITS = 18
BLOCK, FILTER_BITS, TOGETHER = 2048, 1 << 24, 64
#: A text's outline: the weight of its shingles in each of these many parts, in steps of a unit, after the unit and the total.
PARTS = 256
OUTLINE = np.dtype([("unit", "<f4"), ("total", "<f4"), ("steps", "u1", PARTS)])


def shingle_sets(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct shingles of each text, in order, and their counts."""
    shingles, offsets = shingle_hashes(*word_hashes(texts), WIDTH)
    return [np.unique(shingles[a:b], return_counts=True) for a, b in zip(offsets, offsets[1:])]


def counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(COUNTERS - 1)).astype(np.int64)


def document_frequencies(rows: DataFrame) -> np.ndarray:
    """Damped inverse document frequency by counter, from all texts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        n = 0
        for b in slices(batches, "text"):
            shingles, offsets = shingle_hashes(*word_hashes(b.column("text")), WIDTH)
            n += b.num_rows
            document = np.repeat(np.arange(b.num_rows, dtype=np.int64), np.diff(offsets))
            counts += np.bincount(np.unique(document * COUNTERS + counter(shingles)) % COUNTERS, minlength=COUNTERS)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, -1)), pa.array(np.append(counts[seen], n))], ["at", "n"])

    counts = np.zeros(COUNTERS)
    total = 1
    for r in rows.select("text").mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        if r["at"] < 0:
            total = max(1, r["n"])
        else:
            counts[r["at"]] = r["n"]
    share = np.maximum(counts - np.median(counts), 0) / total  # less what any counter gets by chance
    idf = 1 - DEPTH * np.log1p(share / COMMON) / np.log1p(1 / COMMON)
    return np.round(idf * 20) / 20  # nearly all are exactly 1, which is drawn faster


def weights(shingles: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return (1 + np.log(counts)) * idf[counter(shingles)]


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two sets given as sorted shingles and weights; 1 for two empty ones."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    both = np.minimum(a[1][i], b[1][j]).sum()
    union = a[1].sum() + b[1].sum() - both
    return float(both / union) if union else 1.0


class Sampler:
    """Improved consistent weighted sampling with variates read from a table by hash bits.

    The table is in the order of what the variates give for a weight of 1, so
    among shingles of that weight the one with the least hash is drawn.
    """

    def __init__(self, samples: int, seed: int = 11):
        random = np.random.default_rng(seed)
        self.factors = random.integers(1, 2**63, samples, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        table = np.stack((random.gamma(2, 1, 1 << TABLE_BITS), random.random(1 << TABLE_BITS), np.log(random.gamma(2, 1, 1 << TABLE_BITS))))
        self.r, self.beta, self.log_c = table[:, np.argsort(table[2] - table[0] * (1 - table[1]))]

    def __call__(self, shingles: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """One hash for each sample; it names the drawn shingle and its quantised weight."""
        every = np.arange(len(self.factors))
        least = np.full(len(every), np.inf)
        drawn = np.zeros(len(every), np.uint64)
        for i in range(0, len(shingles), BLOCK):
            one = weight[i : i + BLOCK] == 1
            for some, log_w in ((shingles[i : i + BLOCK][one], None), (shingles[i : i + BLOCK][~one], np.log(weight[i : i + BLOCK][~one]))):
                if not len(some):
                    continue
                h = some * self.factors[:, None]
                if log_w is None:
                    best = h.argmin(axis=1)
                    h, named, log_w = h[every, best][:, None], some[best][:, None], 0
                else:
                    named = np.broadcast_to(some, h.shape)
                u = h >> np.uint64(64 - TABLE_BITS)
                t = np.floor(log_w / self.r[u] + self.beta[u])
                a = self.log_c[u] - self.r[u] * (t - self.beta[u] + 1)
                best = a.argmin(axis=1)
                a = a[every, best]
                name = named[every, best] + t[every, best].astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                drawn = np.where(a < least, name, drawn)
                least = np.minimum(a, least)
        return mix(drawn)


def sign(keyed: DataFrame, idf: np.ndarray) -> DataFrame:
    """(id, node, bands) of every row: the hashes of its bands of samples, none for a text without words."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(BANDS * ROWS)
        for b in slices(batches, "text"):
            bands = []
            for shingles, counts in shingle_sets(b.column("text")):
                key = np.arange(BANDS if len(shingles) else 0, dtype=np.uint64)
                if len(shingles):
                    for column in sampler(shingles, weights(shingles, counts, idf)).reshape(BANDS, ROWS).T:
                        key = mix(key + column)
                bands.append(key.view(np.int64))
            yield pa.RecordBatch.from_arrays([b.column("id"), b.column("node"), pa.array(bands, pa.list_(pa.int64()))], ["id", "node", "bands"])

    return keyed.mapInArrow(run, f"id {dict(keyed.dtypes)['id']}, node long, bands array<long>")


def classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """(id, class_id, copies) of every row.

    ``class_id`` is the least id of the row's class and ``copies`` the number
    of rows with its text. Equal texts always share a class; null and empty
    texts are equal. Rows without an id are classed like others.

    Texts are told apart by 64-bit hashes. They move only to be compared, and
    only in pairs whose outlines allow enough similarity: each candidate first
    with one other text of its bands, then with up to three more from which it
    is still apart, so a large group of copies costs one comparison a text. What
    bands of many texts leave open after that goes through an exact filter
    (``between_classes``), so no candidate is skipped.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    idf = document_frequencies(rows)
    keyed = rows.withColumn("node", F.xxhash64("text"))
    signed = sign(keyed, idf).checkpoint()

    banded = signed.select("node", F.explode("bands").alias("band")).distinct()
    orders = [F.col("node").bitwiseXOR(F.col("band")).bitwiseXOR(F.lit(m)) for m in MASKS]
    ends = [f(o).bitwiseXOR(F.col("band")).bitwiseXOR(F.lit(m)) for o, m in zip(orders, MASKS) for f in (F.min, F.max)]
    pivots = banded.groupBy("band").agg(F.count("*").alias("n"), F.array_distinct(F.array(*ends)).alias("pivots")).where("n > 1").checkpoint()
    pairs = gathered(
        banded.join(pivots, "band")
        .select("node", F.explode("pivots").alias("pivot"))
        .where("node != pivot")
        .select(F.greatest("node", "pivot").alias("a"), F.least("node", "pivot").alias("b"))
        .distinct()
        .checkpoint()
    )
    drawn = outlines(keyed, pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), idf)
    pairs = possible(pairs, drawn, threshold)

    first = pairs.groupBy("a").agg(F.min("b").alias("b"))
    found = compare(keyed, first, idf, threshold)
    roots = components(found)
    left = (
        pairs.join(first, ["a", "b"], "left_anti")
        .join(roots.toDF("a", "root_a"), "a", "left")
        .join(roots.toDF("b", "root_b"), "b", "left")
        .where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b"))
        .select("a", "b")
    )
    found = found.union(compare(keyed, left, idf, threshold))
    roots = components(found)
    # Pivots have met every text of their bands; in larger bands the others may still miss a link to each other.
    met = banded.join(pivots.where("n > size(pivots) + 1"), "band").where("not array_contains(pivots, node)")
    met = met.join(roots, "node", "left").select("band", "node", F.coalesce("root", "node").alias("root")).checkpoint()
    apart = met.groupBy("band").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most")
    unsure = met.join(apart, "band", "left_semi").select("node", "root").distinct().checkpoint()
    others = possible(between_classes(keyed, unsure, idf, threshold), drawn, threshold)
    roots = components(found.union(compare(keyed, others, idf, threshold)))

    texts = signed.groupBy("node").agg(F.min("id").alias("least"), F.count("*").alias("copies"))
    texts = texts.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = texts.groupBy("root").agg(F.min("least").alias("class_id"))
    of_text = texts.join(named, "root").select("node", "class_id", "copies")
    return signed.select("id", "node").join(of_text, "node").select(F.col("id").alias(id_col), "class_id", "copies")


def only(keyed: DataFrame, nodes: DataFrame) -> DataFrame:
    """Rows whose node may be among ``nodes``, by a filter of fixed size; the fewer nodes, the fewer others pass.

    The filter goes to every task, so the texts stay where they are, and no
    Python process is needed beside the one that reads what passes.
    """
    bit = F.pmod("node", F.lit(FILTER_BITS))
    word, place = F.shiftright(bit, 6), bit.bitwiseAND(63).cast("int")
    words = nodes.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), place).alias("bit"))
    words = words.groupBy("word").agg(F.bit_or("bit").alias("bits"))
    return keyed.join(F.broadcast(words), (word == F.col("word")) & (F.getbit("bits", place) == 1), "left_semi")


def outline(shingles: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The outline of one text; its steps are rounded up."""
    parts = np.bincount((shingles >> np.uint64(32)).astype(np.int64) % PARTS, weight, PARTS)
    out = np.zeros(1, OUTLINE)
    out["unit"] = unit = np.float32(max(parts.max(), 1) / 254)
    out["total"], out["steps"] = weight.sum(), np.ceil(parts / unit)
    return out


def may_be_similar(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Whether texts with these outlines can be similar enough, pair by pair.

    In no part can two texts share more than the lesser of their weights there.
    """
    both = np.minimum(a["steps"] * a["unit"][:, None], b["steps"] * b["unit"][:, None]).sum(axis=1)
    return both * 1.0001 >= (a["total"] + b["total"]) * (threshold / (1 + threshold))


def outlines(keyed: DataFrame, nodes: DataFrame, idf: np.ndarray) -> DataFrame:
    """(node, outline) of the texts of ``nodes``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            found = [outline(shingles, weights(shingles, counts, idf)).tobytes() for shingles, counts in shingle_sets(b.column("text"))]
            yield pa.RecordBatch.from_arrays([b.column("node"), pa.array(found, pa.binary())], ["node", "outline"])

    drawn = only(keyed.select("node", "text"), nodes).mapInArrow(run, "node long, outline binary")
    return drawn.join(nodes, "node", "left_semi").dropDuplicates(["node"]).checkpoint()


def possible(pairs: DataFrame, drawn: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) of nodes that are not ruled out by their outlines."""

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for sides in batches:
            a, b = (np.frombuffer(b"".join(x.to_pylist()), OUTLINE) for x in sides)
            yield pa.array(may_be_similar(a, b, threshold))

    both = pairs.join(drawn.toDF("a", "x"), "a").join(drawn.toDF("b", "y"), "b")
    return gathered(both.where(F.arrow_udf(run, "boolean", F.ArrowUDFType.SCALAR_ITER)("x", "y")).select("a", "b").checkpoint())


def between_classes(keyed: DataFrame, unsure: DataFrame, idf: np.ndarray, threshold: float) -> DataFrame:
    """The pairs (a, b) among ``unsure`` (node, root) with different roots whose texts can be similar enough.

    Prefix filter: put the shingles of every text in one order, rare ones
    first. The first shingle that two similar texts share has, in each of them,
    at least ``threshold`` of the weight from there on, and both rests must
    hold the overlap that the similarity needs. Only texts outside the most
    frequent class of a shingle look for partners, so a large class is never
    joined with itself.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            sets = [(shingles.view(np.int64), weights(shingles, counts, idf)) for shingles, counts in shingle_sets(b.column("text"))]
            columns = [pa.array([x[i] for x in sets], pa.list_(kind)) for i, kind in enumerate((pa.int64(), pa.float64()))]
            totals = pa.array([float(weight.sum()) for _, weight in sets], pa.float64())
            yield pa.RecordBatch.from_arrays([b.column("node"), totals, *columns], ["node", "total", "shingle", "weight"])

    texts = only(keyed.select("node", "text"), unsure).join(unsure.select("node"), "node", "left_semi").dropDuplicates(["node"])
    sets = texts.mapInArrow(run, "node long, total double, shingle array<long>, weight array<double>").checkpoint()
    # Texts with too much weight in shingles that no other of them has are out already, by a quarter of the shingles.
    quarter = sets.select("node", F.inline(F.arrays_zip("shingle", "weight"))).where(F.col("shingle").bitwiseAND(3) == 0)
    own = quarter.groupBy("shingle").agg(F.min("node").alias("node"), F.max("node").alias("other"), F.max("weight").alias("weight")).where("node = other")
    own = own.groupBy("node").agg(F.sum("weight").alias("own"))
    possible = F.col("total") - F.coalesce("own", F.lit(0.0)) >= F.col("total") * threshold - 1e-6
    left = sets.select("node", "total").join(own, "node", "left").where(possible).select("node").checkpoint()
    items = sets.join(small(left), "node").select("node", "total", F.inline(F.arrays_zip("shingle", "weight")))
    shared = items.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    onward = Window.partitionBy("node").orderBy("n", "shingle").rowsBetween(0, Window.unboundedFollowing)
    prefix = items.join(shared, "shingle").withColumn("rest", F.sum("weight").over(onward)).where(F.col("rest") >= F.col("total") * threshold - 1e-6)
    prefix = prefix.join(unsure, "node").select("shingle", "node", "root", "total", "rest").checkpoint()

    most = prefix.groupBy("shingle", "root").agg(F.count("*").alias("n")).groupBy("shingle").agg(F.count("*").alias("roots"), F.max_by("root", F.struct("n", "root")).alias("most"))
    asks = prefix.join(most.where("roots > 1"), "shingle").where("root != most").drop("roots", "most")
    x, y = asks.alias("x"), prefix.alias("y")
    enough = F.least("x.rest", "y.rest") >= (F.col("x.total") + F.col("y.total")) * (threshold / (1 + threshold)) - 1e-6
    pairs = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.root") != F.col("y.root")) & enough)
    return pairs.select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")).distinct().checkpoint()


def compare(keyed: DataFrame, pairs: DataFrame, idf: np.ndarray, threshold: float) -> DataFrame:
    """The pairs (a, b) of nodes whose texts are similar enough.

    Each ``a`` sends its text to the place where that of ``b`` waits; a ``b``
    that many ask for waits in several places.
    """
    asked = pairs.groupBy("b").agg((F.count("*") / TOGETHER + 1).cast("int").alias("places"))
    at = gathered(pairs.join(asked, "b").select("a", "b", F.pmod(F.xxhash64("a"), F.col("places")).alias("place")).checkpoint())
    sent = at.select(F.col("a").alias("node"), "b", "place", F.lit(True).alias("asks"))
    sent = sent.union(at.select("b", "b", "place", F.lit(False)).distinct())
    texts = only(keyed.select("node", "text"), sent.select("node")).dropDuplicates(["node"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waits, has = None, None
        for b in slices(batches, "text"):
            pairs = []
            rows = zip(shingle_sets(b.column("text")), *(b.column(c).to_pylist() for c in ("node", "b", "asks")))
            for (shingles, counts), node, to, asks in rows:
                weighed = shingles, weights(shingles, counts, idf)
                if not asks:
                    waits, has = to, weighed
                elif waits == to and similarity(weighed, has) >= threshold:
                    pairs.append((node, to))
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["a", "b"])

    together = texts.join(sent, "node").repartition("b", "place").sortWithinPartitions("b", "place", "asks")
    return gathered(together.mapInArrow(run, "a long, b long").checkpoint())

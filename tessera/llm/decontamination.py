"""Benchmark passages in documents, by fingerprints of windows as long as each item.

A document's windows and the items get SimHash fingerprints of their five-word
shingles. Fingerprints are cut into blocks; if two differ in at most
``RADIUS`` bits, some block differs in at most two, and tables of the items'
blocks with up to two bits flipped find every such item. For these, the share
of the item's weight that the window holds decides; a shingle weighs more the
fewer items have it. Windows with too few shingles of the benchmark to hold
enough of any item are not fingerprinted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tessera.llm.texts import blocks, shingle_hashes, slices, word_hashes

WIDTH = 5
#: 64 bits in 8 blocks of a byte: with at most 23 differing bits, some block has at most two of them.
BLOCKS, RADIUS = 8, 23
NEAR_BYTES = np.array([x for x in range(256) if x.bit_count() <= 2], np.uint8)


def window_prints(shingles: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """SimHash (8 bytes a row) of the ``width`` shingles from each start."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.concatenate((np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)))
    return np.packbits(2 * (sums[starts + width] - sums[starts]) > width, axis=1)


class Items:
    """Benchmark items with their fingerprint tables."""

    def __init__(self, ids: list, texts: list[str | None], threshold: float, total: int, counted: tuple[np.ndarray, np.ndarray]):
        """``counted`` holds the items' shingles in order and how many of all ``total`` items have each."""
        self.threshold = threshold
        shingles, offsets = shingle_hashes(*word_hashes(pa.array(texts, pa.string())), WIDTH)
        kept = np.flatnonzero(np.diff(offsets))
        self.ids = [ids[i] for i in kept]
        self.sizes = np.diff(offsets)[kept]
        prints = [window_prints(shingles[offsets[i] : offsets[i + 1]], np.zeros(1, int), n)[0] for i, n in zip(kept, self.sizes)]
        self.prints = np.array(prints, np.uint8).reshape(-1, BLOCKS)
        own = [np.unique(shingles[offsets[i] : offsets[i + 1]]) for i in kept]
        self.known, items = counted
        weight = np.log1p(total / items)
        self.shares = []  # of each item: its shingles' places in ``known`` and their shares of its weight
        for x in own:
            at = np.searchsorted(self.known, x)
            self.shares.append((at, weight[at] / weight[at].sum()))
        self.marks = np.zeros(len(self.known) + 1, bool)
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.known >> np.uint64(48)] = True
        # For each item size: its items and, for each block and byte, which of them are at most two bits away there.
        self.tables = []
        for size in np.unique(self.sizes):
            same = np.flatnonzero(self.sizes == size)
            table = np.zeros((BLOCKS, 256, len(same)), bool)
            for block in range(BLOCKS):
                table[block, self.prints[same, block][:, None] ^ NEAR_BYTES, np.arange(len(same))[:, None]] = True
            least = min(int(np.searchsorted(np.cumsum(np.sort(self.shares[i][1])[::-1]), threshold - 1e-9)) + 1 for i in same)
            self.tables.append((int(size), least, same, table))

    def places(self, shingles: np.ndarray) -> np.ndarray:
        """Place of each shingle in ``known``, -1 for others."""
        out = np.full(len(shingles), -1)
        some = np.flatnonzero(self.maybe[shingles >> np.uint64(48)])
        at = np.minimum(np.searchsorted(self.known, shingles[some]), len(self.known) - 1)
        same = self.known[at] == shingles[some]
        out[some[same]] = at[same]
        return out

    def search(self, shingles: np.ndarray, places: np.ndarray) -> dict[int, tuple[float, int]]:
        """Best window of each item found in one document: item to (similarity, first shingle)."""
        best: dict[int, tuple[float, int]] = {}
        hits = np.flatnonzero(places >= 0)
        known = np.concatenate(([0], np.cumsum(places >= 0)))
        for size, least, same, table in self.tables:
            width = min(size, len(shingles))
            around = (hits[:, None] - np.arange(width)).ravel()
            starts = np.unique(around[(around >= 0) & (around <= len(shingles) - width)])
            starts = starts[known[starts + width] - known[starts] >= least]
            # Cut where hits are far apart, so the sums stay short.
            for part in np.split(starts, np.flatnonzero(np.diff(starts) > width) + 1) if len(starts) else ():
                low, high = int(part[0]), int(part[-1]) + width
                prints = window_prints(shingles[low:high], part - low, width)
                near = np.zeros((len(part), len(same)), bool)
                for block in range(BLOCKS):
                    near |= table[block, prints[:, block]]
                windows, items = np.nonzero(near)
                close = np.bitwise_count(prints[windows] ^ self.prints[same[items]]).sum(axis=1) <= RADIUS
                for start, item in zip(part[windows[close]].tolist(), same[items[close]].tolist()):
                    at, share = self.shares[item]
                    inside = places[start : start + width]
                    self.marks[inside] = True  # -1 marks the spare last place
                    held = float(share[self.marks[at]].sum())
                    self.marks[inside] = False
                    if held >= self.threshold - 1e-9 and held > best.get(item, (0.0, 0))[0] + 1e-9:
                        best[item] = min(held, 1.0), start
        return best


def find(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """(id, item, similarity, first_word, n_words) of each document and benchmark item it holds.

    The best window counts, the first of equal ones. Null and empty texts hold
    nothing, null and empty items are in nothing, and repeated rows give
    repeated results. Any number of items works: they are taken in blocks, with
    shingles weighted by the whole benchmark.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    counts = item_counts(items).checkpoint()
    found = [find_block(docs, block, counts, dict(items.dtypes)["item"], id_col, text_col, threshold) for block in blocks(items)]
    return reduce(DataFrame.union, found).withColumnRenamed("item", item_col)


def item_counts(items: DataFrame) -> DataFrame:
    """(shingle, n): how many distinct items have each shingle; the null shingle stands for all items with words."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            shingles, offsets = shingle_hashes(*word_hashes(b.column("text")), WIDTH)
            own = [np.unique(shingles[x:y]).view(np.int64) for x, y in zip(offsets, offsets[1:]) if y > x]
            for x in own:
                yield pa.RecordBatch.from_arrays([pa.array([None, *x.tolist()], pa.int64())], ["shingle"])

    return items.distinct().select("text").mapInArrow(run, "shingle long").groupBy("shingle").agg(F.count("*").alias("n"))


def find_block(docs: DataFrame, items: list[Row], counts: DataFrame, item_type: str, id_col: str, text_col: str, threshold: float) -> DataFrame:
    """``find`` for as many items as one task can hold."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = dict(rows.dtypes)["id"]
    own = np.unique(shingle_hashes(*word_hashes(pa.array([r["text"] for r in items], pa.string())), WIDTH)[0])
    wanted = docs.sparkSession.createDataFrame(pa.table({"shingle": own.view(np.int64)}))
    n = {r["shingle"]: r["n"] for r in counts.join(wanted, "shingle").union(counts.where("shingle is null")).collect()}
    counted = own, np.array([n[x] for x in own.view(np.int64).tolist()], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(([tuple(r) for r in items], n.get(None, 0), counted))
    arrow_type = pa.string() if item_type == "string" else pa.int32() if item_type == "int" else pa.int64()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some, total, counted = shared.value
        known = Items(*map(list, zip(*some)), threshold, total, counted) if some else None
        for b in slices(batches, "text"):
            if not known or not known.ids:
                continue
            words, word_offsets = word_hashes(b.column("text"))
            shingles, offsets = shingle_hashes(words, word_offsets, WIDTH)
            places = known.places(shingles)
            counts = np.concatenate(([0], np.cumsum(places >= 0)))
            found = []
            for i in np.flatnonzero(counts[offsets[1:]] > counts[offsets[:-1]]):
                own = slice(offsets[i], offsets[i + 1])
                n_words = word_offsets[i + 1] - word_offsets[i]
                for item, (similarity, first) in known.search(shingles[own], places[own]).items():
                    found.append((int(i), known.ids[item], similarity, first, min(int(known.sizes[item]) + WIDTH - 1, int(n_words) - first)))
            rows, *columns = zip(*found) if found else [()] * 5
            ids = b.column("id").take(pa.array(rows, pa.int64()))
            kinds = [arrow_type, pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, k) for c, k in zip(columns, kinds))], ["id", "item", "similarity", "first_word", "n_words"])

    out = rows.mapInArrow(run, f"id {kind}, item {item_type}, similarity double, first_word long, n_words long")
    return out.withColumnRenamed("id", id_col)

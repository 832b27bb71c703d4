"""The best documents for every query, by term weights, from an index that skips what cannot win.

Terms are runs of digits, ASCII letters and signs outside ASCII; only A to Z
are read in lower case. A term's weight falls with the number of documents
that hold it, and its score in a document grows with its count there and falls
with the document's length. All scores are whole numbers.

Every task indexes its documents in parts. A posting list is cut into blocks
that keep their highest score beside packed document numbers and counts. Lists
whose highest scores together cannot reach a query's current last place are
not essential: they bring no candidates, and are looked up only for those that
the others brought. A candidate that cannot get there even with the highest
score of its block is dropped before the block is unpacked.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.texts import LOWER, run_hashes, slices

#: Bytes that are no part of a term: ASCII without digits and letters.
NO_TERM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Postings to a block, documents to an index part, and bytes of query text that go to every task at once.
BLOCK, PART, QUERY_BYTES = 64, 4096, 1 << 22


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return run_hashes(texts, NO_TERM, LOWER)


def term_score(count: np.ndarray, length_factor: np.ndarray) -> np.ndarray:
    """Score of a term before its weight, in millionths; ``length_factor`` is 100 for a document of mean length."""
    return 1_000_000_000 * count // (1000 * count + 12 * length_factor)


class Postings:
    """One term's documents in an index part, in packed blocks."""

    def __init__(self, docs: np.ndarray, counts: np.ndarray, factors: np.ndarray):
        scores = term_score(counts, factors[docs])
        starts = np.arange(0, len(docs), BLOCK)
        self.factors = factors
        self.first = docs[starts]
        self.most = np.maximum.reduceat(scores, starts)
        self.top = int(self.most.max())
        small = np.uint8 if counts.max() < 256 else np.int64
        self.blocks = [((docs[i : i + BLOCK] - docs[i]).astype(np.uint16), counts[i : i + BLOCK].astype(small)) for i in starts]

    def unpack(self, which: Iterable[int]) -> tuple[np.ndarray, np.ndarray]:
        """Documents of some blocks, and the term's scores there."""
        docs = np.concatenate([self.first[i] + self.blocks[i][0] for i in which])
        counts = np.concatenate([self.blocks[i][1] for i in which]).astype(np.int64)
        return docs, term_score(counts, self.factors[docs])


class Part:
    """Posting lists of the query terms over some documents."""

    def __init__(self, docs: np.ndarray, terms: np.ndarray, factors: np.ndarray):
        self.n = len(factors)
        pairs, counts = np.unique(terms * self.n + docs, return_counts=True)
        terms, docs = np.divmod(pairs, max(1, self.n))
        ends = np.flatnonzero(np.diff(terms, append=-1)) + 1
        self.lists = {int(terms[a]): Postings(docs[a:b], counts[a:b], factors) for a, b in zip([0, *ends[:-1]], ends)} if len(terms) else {}

    def search(self, query: dict[int, int], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that reach a score of ``least``, and all their scores; ``query`` has the weight of each term."""
        lists = sorted(((self.lists[t].top * w, w, self.lists[t]) for t, w in query.items() if t in self.lists), key=lambda x: x[0])
        below = np.cumsum([0, *(x[0] for x in lists)])  # what all lists before this one can add
        essential = max(0, int(np.searchsorted(below[1:], least)))
        total = np.zeros(self.n, np.int64)
        for _, weight, postings in lists[essential:]:
            docs, scores = postings.unpack(range(len(postings.blocks)))
            total[docs] += weight * scores
        found = np.flatnonzero(total)
        found = found[total[found] + below[essential] >= least]
        for i in range(essential - 1, -1, -1):
            if not len(found):
                break
            _, weight, postings = lists[i]
            block = np.maximum(np.searchsorted(postings.first, found, "right") - 1, 0)
            can = total[found] + weight * postings.most[block] + below[i] >= least
            found, block = found[can], block[can]
            if len(found):
                docs, scores = postings.unpack(np.unique(block))
                at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
                total[found] += np.where(docs[at] == found, weight * scores[at], 0)
        found = found[total[found] >= max(1, least)]
        return found, total[found]


def parts(batches: Iterable[pa.RecordBatch], vocabulary: np.ndarray, n_docs: int, n_terms: int) -> Iterator[tuple[Part, pa.Array]]:
    """Index parts of a task's documents (id, text), with the ids of each."""
    ids, docs, terms, factors = [], [], [], []

    def flush() -> tuple[Part, pa.Array]:
        return Part(*(np.concatenate(x) for x in (docs, terms, factors))), pa.concat_arrays(ids)

    size = 0
    for some in slices(batches, "text"):
        for b in [some.slice(i, PART) for i in range(0, some.num_rows, PART)]:
            if size + b.num_rows > PART:
                yield flush()
                ids, docs, terms, factors, size = [], [], [], [], 0
            hashes, offsets = term_hashes(b.column("text"))
            lengths = np.diff(offsets)
            at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = vocabulary[at] == hashes
            docs.append((size + np.repeat(np.arange(b.num_rows), lengths))[known])
            terms.append(at[known])
            factors.append(75 + 25 * lengths * n_docs // max(1, n_terms))
            ids.append(b.column("id"))
            size += b.num_rows
    if size:
        yield flush()


def statistics(rows: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int, int]:
    """Documents that hold each term of the vocabulary; documents with terms; all their terms."""
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        counts = np.zeros(len(vocabulary) + 2, np.int64)
        for b in slices(batches, "text"):
            hashes, offsets = term_hashes(b.column("text"))
            lengths = np.diff(offsets)
            at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            doc = np.repeat(np.arange(b.num_rows), lengths)
            once = np.unique((doc * len(vocabulary) + at)[vocabulary[at] == hashes])
            counts[:-2] += np.bincount(once % len(vocabulary), minlength=len(vocabulary))
            counts[-2:] += (lengths > 0).sum(), lengths.sum()
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["at", "n"])

    counts = np.zeros(len(vocabulary) + 2, np.int64)
    for r in rows.select("text").mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        counts[r["at"]] = r["n"]
    return counts[:-2], int(counts[-2]), int(counts[-1])


def best(held: list[tuple], more: list[tuple], k: int) -> list[tuple]:
    """The first ``k`` of some (score, id): highest scores first, equal ones by id, those without an id last."""
    return sorted(held + more, key=lambda x: (-x[0], x[1] is None, x[1] if x[1] is not None else 0))[:k]


def search(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text", query_col: str = "item_id") -> DataFrame:
    """(query id, rank, document id, score) of each query's ``k`` best documents.

    ``queries`` has its texts in ``text_col`` too; repeated rows are one query.
    Only documents with a score above 0 are ranked, equal scores by ascending
    id, documents without an id last. Documents with the same id are separate
    ones. Null and empty texts hold no terms, as documents and as queries.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    wanted = queries.select(F.col(query_col).alias("query"), F.col(text_col).alias("text")).distinct()
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    turns = size // QUERY_BYTES + 1  # each turn takes a bounded share of the queries through all documents
    found = [search_some(rows, wanted.where(F.pmod(F.xxhash64("query", "text"), F.lit(turns)) == i), k) for i in range(turns)]
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out.select(F.col("query").alias(query_col), "rank", F.col("id").alias(id_col), "score")


def search_some(rows: DataFrame, wanted: DataFrame, k: int) -> DataFrame:
    """``search`` for queries (query, text) that fit into every task."""
    asked = sorted(wanted.collect(), key=repr)
    hashes, offsets = term_hashes(pa.array([r["text"] for r in asked], pa.string()))
    vocabulary = np.unique(np.append(hashes, np.uint64(0)))
    held_by, n_docs, n_terms = statistics(rows, vocabulary)
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in held_by]
    terms = np.searchsorted(vocabulary, hashes)
    plans = []
    for a, b in zip(offsets, offsets[1:]):
        some, times = np.unique(terms[a:b], return_counts=True)
        plans.append({int(t): weights[t] * int(n) for t, n in zip(some, times)})
    shared = rows.sparkSession.sparkContext.broadcast((vocabulary, plans))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, plans = shared.value
        tops: list[list[tuple]] = [[] for _ in plans]
        kind = None
        for part, ids in parts(batches, vocabulary, n_docs, n_terms):
            kind = ids.type
            place = np.empty(len(ids), np.int64)
            place[pc.sort_indices(ids).to_numpy()] = np.arange(len(ids))
            for i, plan in enumerate(plans):
                found, scores = part.search(plan, tops[i][-1][0] if len(tops[i]) == k else 0)
                first = np.lexsort((place[found], -scores))[:k]
                if len(first):
                    tops[i] = best(tops[i], list(zip(scores[first].tolist(), ids.take(pa.array(found[first])).to_pylist())), k)
        if kind is not None:
            out = [(i, d, s) for i, top in enumerate(tops) for s, d in top]
            columns = [pa.array([x[j] for x in out], t) for j, t in enumerate((pa.int32(), kind, pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["at", "id", "score"])

    merged = Window.partitionBy("at").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
    tops = rows.mapInArrow(run, f"at int, id {dict(rows.dtypes)['id']}, score long").withColumn("rank", F.row_number().over(merged)).where(F.col("rank") <= k)
    names = rows.sparkSession.createDataFrame([(i, r["query"]) for i, r in enumerate(asked)], f"at int, query {dict(wanted.dtypes)['query']}")
    return tops.join(F.broadcast(names), "at").select("query", "rank", "id", "score")

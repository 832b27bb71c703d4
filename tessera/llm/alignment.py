"""How the tokens of two vocabularies meet in the same texts.

Both tokenizers cut the same bytes: a space and the text. Places where both cut
split a text into groups, and in a group every pair of tokens whose bytes
overlap is linked. Most groups are one token of each with the same bytes. Which
token that is in the other vocabulary is looked up once (the identity map), so
those links are counted in vectors as long as the vocabulary. Only the other
links are counted as pairs, in a shuffle.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import slices

#: A pair is one number: A's id, then B's in the lower half.
SHIFT, MASK_B = 32, (1 << 32) - 1
ID_B = f"pair & {MASK_B}L"
#: How byte-level vocabularies cut a text before they merge.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A pair with more than this share of all pair links goes to every task; there are at most as many such pairs as its inverse.
OFTEN = 1 / (1 << 17)
ENCODED = "id {id}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, same array<int>, times array<int>, pairs array<long>, pair_times array<int>"


def byte_of_sign() -> dict[str, int]:
    """The byte that each sign of a byte-level vocabulary stands for: printable ones for themselves, the others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass(frozen=True)
class Vocabularies:
    """Files of a byte-level vocabulary (A) and of a piece vocabulary (B), loaded where they are used."""

    byte_level: str
    pieces: str

    @cached_property
    def a(self):
        """An encoder that merges in the order of the ids, which for this kind of vocabulary is the order of its merges."""
        import tiktoken

        with open(self.byte_level, encoding="utf-8") as f:
            model = json.load(f)["model"]
        ids = [model["vocab"]["".join(pair) if isinstance(pair, list) else pair.replace(" ", "")] for pair in model["merges"]]
        if ids != sorted(ids):
            raise ValueError(f"the ids in {self.byte_level} are not in the order of its merges")
        single = set(byte_of_sign())
        ranks = {self.bytes_a[i]: i for i in ids} | {self.bytes_a[i]: i for entry, i in model["vocab"].items() if entry in single}
        return tiktoken.Encoding("byte level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def b(self):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_file=self.pieces)

    @cached_property
    def bytes_a(self) -> list[bytes]:
        with open(self.byte_level, encoding="utf-8") as f:
            entries = json.load(f)["model"]["vocab"]
        signs = byte_of_sign()
        out = [b""] * (max(entries.values()) + 1)
        for entry, i in entries.items():
            out[i] = bytes(signs[c] for c in entry) if all(c in signs for c in entry) else entry.encode()
        return out

    @cached_property
    def bytes_b(self) -> list[bytes]:
        model = self.b
        return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i in range(model.get_piece_size()) for p in [model.id_to_piece(i)]]

    @cached_property
    def lengths(self) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.array([len(x) for x in entries], np.int64) for entries in (self.bytes_a, self.bytes_b))

    @cached_property
    def same(self) -> np.ndarray:
        """For each id of A, the id of B with the same bytes, or -1. Of several the one that is no single-byte entry."""
        ids = {x: i for i, x in reversed(list(enumerate(self.bytes_b)))} | {x: i for i, x in enumerate(self.bytes_b) if not self.b.is_byte(i)}
        return np.array([ids.get(x, -1) for x in self.bytes_a], np.int64)

    @cached_property
    def spelt(self) -> tuple[pa.Array, pa.Array]:
        """The bytes of both sides' entries as columns."""
        return tuple(pa.array(entries, pa.large_binary()) for entries in (self.bytes_a, self.bytes_b))

    @cached_property
    def written(self) -> pa.Array:
        """All ids as text with a comma, then all with the bar that ends a group's A ids, then all with the semicolon that ends its B ids."""
        return pa.array([f"{i}{mark}".encode() for mark in ",|;" for i in range(self.size)], pa.large_binary())

    @cached_property
    def size(self) -> int:
        return max(len(self.bytes_a), len(self.bytes_b))

    def align(self, text: str | None, a: np.ndarray, b: np.ndarray) -> tuple | None:
        """Groups, links and digest of one text from its ids; None if either side does not keep its bytes."""
        want = f" {text}".encode()
        if joined(self.spelt[0], a) != want or joined(self.spelt[1], b) != want:
            return None
        cut_a, cut_b = np.zeros((2, len(want) + 1), bool)
        cut_a[np.cumsum(self.lengths[0][a])] = True
        cut_b[np.cumsum(self.lengths[1][b])] = True
        # Each stretch between two neighbouring ends, of either side, is the overlap of one pair.
        ends = np.flatnonzero(cut_a | cut_b)
        in_a, in_b = cut_a[ends], cut_b[ends]
        both = in_a & in_b
        upto_a, upto_b, groups = np.cumsum(in_a), np.cumsum(in_b), np.cumsum(both)
        left, right = a[upto_a - in_a], b[upto_b - in_b]
        equal = self.same[left] == right
        same, times = np.unique(left[equal], return_counts=True)
        pairs, pair_times = np.unique((left[~equal] << SHIFT) + right[~equal], return_counts=True)

        # A group's A ids follow the B ids of the groups before it, its B ids follow its A ids.
        group, last_a, last_b = groups - both, both[in_a], both[in_b]
        ids = np.empty(len(a) + len(b), np.int64)
        ids[np.arange(len(a)) + np.append(0, upto_b[both])[group[in_a]]] = a + self.size * last_a
        ids[np.arange(len(b)) + upto_a[both][group[in_b]]] = b + 2 * self.size * last_b
        digest = hashlib.sha256(joined(self.written, ids)[:-1]).hexdigest()
        return len(a), len(b), int(groups[-1]), len(ends), digest, same, times, pairs, pair_times


def joined(entries: pa.Array, ids: np.ndarray) -> bytes:
    """The entries with these ids, one after another."""
    if not len(ids):
        return b""
    taken = entries.take(pa.array(ids))
    return taken.buffers()[2].to_pybytes()[: np.frombuffer(taken.buffers()[1], np.int64)[len(ids)]]


@lru_cache(maxsize=2)
def loaded(byte_level: str, pieces: str) -> Vocabularies:
    """One copy for all tasks of a worker."""
    return Vocabularies(byte_level, pieces)


NOTHING = (0, 0, 0, 0, "", *[np.zeros(0, np.int64)] * 4)


def encode(docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text's groups, with its links counted by identical token (``same``) and by other pair."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = loaded(byte_level, pieces)
        for batch in slices(batches, "text"):
            texts = batch.column("text").to_pylist()
            full = [t for t in texts if t]
            ids = zip((v.a.encode_to_numpy(f" {t}") for t in full), v.b.encode(full, num_threads=1))
            out = []
            for t in texts:
                got = None
                if t:
                    a, b = next(ids)
                    got = v.align(t, a.astype(np.int64), np.array(b, np.int64))
                out.append(got or NOTHING)
            kinds = (*[pa.int64()] * 4, pa.string(), *[pa.list_(k) for k in (pa.int32(), pa.int32(), pa.int64(), pa.int32())])
            columns = [pa.array([x[i] for x in out], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], schema.names)

    form = ENCODED.format(id=dict(rows.dtypes)["id"])
    schema = rows.sparkSession.createDataFrame([], form).schema
    return rows.mapInArrow(run, form)


def count_same(encoded: DataFrame, size: int) -> np.ndarray:
    """How often each id of A alone meets the id of B with the same bytes, over all texts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for b in batches:
            same, times = (b.column(c).flatten().to_numpy() for c in ("same", "times"))
            counts += np.bincount(same, times, size).astype(np.int64)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["a", "n"])

    counts = np.zeros(size, np.int64)
    for r in encoded.select("same", "times").mapInArrow(run, "a long, n long").groupBy("a").agg(F.sum("n").alias("n")).collect():
        counts[r["a"]] = r["n"]
    return counts


def align(docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for every document: its tokens, groups and links, and how common its links are in all documents.

    ``n_best`` counts the links whose pair is the most frequent one of its B
    id, ties included, and ``count_sum`` sums over the links how often their
    pair is linked in all documents. Null and empty texts have no tokens, nor
    have texts whose bytes one of the vocabularies does not keep; their digest
    is empty. Rows with the same id, or without one, are separate documents.
    """
    same = loaded(byte_level, pieces).same
    encoded = encode(docs, byte_level, pieces, id_col, text_col).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    often = count_same(encoded, len(same))
    links = encoded.select(F.inline(F.arrays_zip("pairs", "pair_times")))
    counts = links.groupBy(F.col("pairs").alias("pair")).agg(F.sum("pair_times").alias("n")).checkpoint()

    # Everything that is collected here is bounded by the vocabularies or by OFTEN, not by the documents.
    most = np.zeros(int(same.max()) + 1, np.int64)
    np.maximum.at(most, same[same >= 0], often[same >= 0])
    of_b = {r["b"]: r["n"] for r in counts.groupBy(F.expr(ID_B).alias("b")).agg(F.max("n").alias("n")).collect()}
    most = np.array([max(of_b.get(i, 0), most[i] if i < len(most) else 0) for i in range(max([len(most) - 1, *of_b]) + 1)], np.int64)
    total = counts.agg(F.sum("n")).first()[0] or 0
    common = sorted((r["pair"], r["n"]) for r in counts.where(F.col("n") > total * OFTEN).collect()) or [(-1, 0)]
    shared = encoded.sparkSession.sparkContext.broadcast((*np.array(common, np.int64).T, often, most, same))
    kept = ["row", "id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, common_n, often, most, same = shared.value
        for b in slices(batches, "pairs"):
            ids, times, pairs, pair_times = (b.column(c).flatten().to_numpy().astype(np.int64) for c in ("same", "times", "pairs", "pair_times"))
            ends = {c: b.column(c).offsets.to_numpy() - b.column(c).offsets[0].as_py() for c in ("same", "pairs")}

            def summed(column: str, values: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate(([0], np.cumsum(values)))[ends[column]])

            at = np.minimum(np.searchsorted(common, pairs), len(common) - 1)
            known = common[at] == pairs
            n = common_n[at] * known
            best = summed("same", times * (often[ids] == most[same[ids]])) + summed("pairs", pair_times * (known & (n == most[pairs & MASK_B])))
            count = summed("same", times * often[ids]) + summed("pairs", pair_times * n)
            left = pa.array(np.concatenate(([0], np.cumsum(~known)))[ends["pairs"]], pa.int32())
            rest = [pa.ListArray.from_arrays(left, pa.array(x[~known])) for x in (pairs, pair_times)]
            yield pa.RecordBatch.from_arrays([*(b.column(c) for c in kept), pa.array(best), pa.array(count), *rest], [*kept, "n_best", "count_sum", "pairs", "pair_times"])

    form = f"row long, id {dict(encoded.dtypes)['id']}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long, pairs array<long>, pair_times array<long>"
    known = encoded.mapInArrow(run, form).checkpoint()
    highest = encoded.sparkSession.createDataFrame(list(enumerate(most.tolist())), "b long, most long")
    rare = known.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), "pair_times"))).join(counts, "pair")
    rare = rare.withColumn("b", F.expr(ID_B)).join(F.broadcast(highest), "b").groupBy("row").agg(
        F.sum(F.when(F.col("n") == F.col("most"), F.col("pair_times")).otherwise(0)).alias("more_best"),
        F.sum(F.col("n") * F.col("pair_times")).alias("more_count"),
    )
    out = known.join(rare, "row", "left")
    plus = [(F.col(x) + F.coalesce(y, F.lit(0))).alias(x) for x, y in (("n_best", "more_best"), ("count_sum", "more_count"))]
    return out.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", *plus, "groups_sha256")

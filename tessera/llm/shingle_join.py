"""Documents linked by their n-grams, found with prefix trees.

A text is the set of its word n-grams. Two texts are linked when their sets'
Jaccard similarity reaches a threshold, and documents joined by links, directly
or through others, form a component. The join is exact: no link is missed.

* Most texts share too few n-grams with the rest of the corpus for any link.
  Counting a quarter of all n-grams, chosen by hash, shows which (``linkable``).
* The n-grams of the others get one order, the most frequent ones first. Sets of linked
  texts share one of their rarest n-grams, so each set meets the least one with
  which it shares any of these, and the sets that meet are joined through a
  tree in which equal beginnings are stored once (``Tree``).
* What is then still in different components, though it shares a rare n-gram,
  is joined the same way. Groups of copies are in one component by then, so
  their pairs are never listed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.graphs import components
from tessera.llm.texts import LOWER, SPACES, mix, run_hashes, shingle_hashes, slices, small

#: Bits of an n-gram's hash; its frequency class stands above them.
HASH_BITS = 58
HASH = np.int64((1 << HASH_BITS) - 1)
#: Sets that hold an n-gram from which on its frequency is told, and n-grams of sets that are joined in one tree.
OFTEN, TREE = 16, 1 << 16


def ngram_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Hashes of the distinct n-grams of each text; only A to Z are read in lower case."""
    ngrams, ends = shingle_hashes(*run_hashes(texts, SPACES, LOWER), width)
    return [np.unique(ngrams[a:b]).view(np.int64) for a, b in zip(ends, ends[1:])]


def set_hash(ngrams: np.ndarray) -> int:
    return int(mix(np.array([mix(ngrams.view(np.uint64)).sum() + np.uint64(len(ngrams))]))[0].view(np.int64))


def sign(rows: DataFrame, width: int) -> DataFrame:
    """(id, key, node, n, sample) of (id, key, text): a hash and the size of each text's set, and a quarter of its n-grams."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            sets = ngram_sets(b.column("text"), width)
            nodes, sizes = pa.array([set_hash(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64())
            samples = pa.array([s[(s & 3) == 0] for s in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([b.column("id"), b.column("key"), nodes, sizes, samples], ["id", "key", "node", "n", "sample"])

    return rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, key long, node long, n long, sample array<long>")


def linkable(signed: DataFrame, percent: int) -> DataFrame:
    """(key, node, n), one row for each set that can have a link: at most ``100 - percent`` percent of its n-grams are known to be in no other set."""
    ngrams = signed.select("node", F.explode("sample").alias("ngram"))
    own = ngrams.groupBy("ngram").agg(F.min("node").alias("node"), F.max("node").alias("other")).where("node = other")
    missing = own.groupBy("node").agg(F.count("*").alias("missing"))
    sets = signed.where("n > 0").groupBy("node", "n").agg(F.min("key").alias("key"))
    can = (F.col("n") - F.coalesce("missing", F.lit(0))) * 100 >= F.col("n") * percent
    return sets.join(missing, "node", "left").where(can).select("key", "node", "n")


def ordered_sets(rows: DataFrame, some: DataFrame, width: int) -> DataFrame:
    """(node, n, ngrams) of the chosen sets, with the n-grams in one order: the higher their class of frequency, the earlier."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for b in slices(batches, "text"):
            fresh = [i for i, node in enumerate(b.column("node").to_pylist()) if node not in seen and not seen.add(node)]
            b = b.take(pa.array(fresh, pa.int64()))
            sets = [np.unique(s & HASH) for s in ngram_sets(b.column("text"), width)]
            yield pa.RecordBatch.from_arrays([b.column("node"), b.column("n"), pa.array(sets, pa.list_(pa.int64()))], ["node", "n", "ngrams"])

    texts = rows.select("key", "text").join(small(some), "key").select("node", "n", "text")
    sets = texts.mapInArrow(run, "node long, n long, ngrams array<long>").dropDuplicates(["node"]).checkpoint()
    items = sets.select("node", F.explode("ngrams").alias("ngram"))
    often = items.groupBy("ngram").agg(F.count("*").alias("sets")).where(F.col("sets") >= OFTEN).checkpoint()
    ranked = F.expr(f"shiftleft(cast(least(floor(log2(sets)), 31) as bigint), {HASH_BITS}) | ngram")
    known = items.join(small(often), "ngram").groupBy("node").agg(F.collect_list("ngram").alias("plain"), F.collect_list(ranked).alias("ranked"))
    others = F.when(F.col("plain").isNull(), F.col("ngrams")).otherwise(F.concat(F.array_except("ngrams", "plain"), "ranked"))
    return sets.join(known, "node", "left").select("node", "n", F.sort_array(others, asc=False).alias("ngrams"))


def can_link(a: Column, b: Column, overlap: Column, percent: int) -> Column:
    """Whether sets of these sizes with at most this overlap can be similar enough."""
    return overlap * (100 + percent) >= (a + b) * percent


class Tree:
    """Sets as paths from a root; equal beginnings are one path.

    A branch has a run of n-grams, the sets that end with it, the size of the
    smallest set that passes through it and the longest rest beyond it.
    """

    def __init__(self, run: np.ndarray, least: int, longest: int = 0, ends: tuple = ()):
        self.run, self.least, self.longest, self.ends = run, least, longest, list(ends)
        self.branches: dict[int, Tree] = {}

    def add(self, ngrams: np.ndarray, name: int, size: int) -> None:
        at = self
        while True:
            at.least, at.longest = min(at.least, size), max(at.longest, len(ngrams))
            if not len(ngrams):
                at.ends.append((name, size))
                return
            first = int(ngrams[0])
            branch = at.branches.get(first)
            if branch is None:
                at.branches[first] = Tree(ngrams, size, 0, [(name, size)])
                return
            m = min(len(branch.run), len(ngrams))
            differ = branch.run[:m] != ngrams[:m]
            k = int(differ.argmax()) if differ.any() else m
            if k < len(branch.run):  # part the branch where the two sets part
                upper = Tree(branch.run[:k], branch.least, branch.longest + len(branch.run) - k)
                branch.run = branch.run[k:]
                upper.branches[int(branch.run[0])] = branch
                at.branches[first] = branch = upper
            at, ngrams = branch, ngrams[k:]

    def similar(self, ngrams: np.ndarray, size: int, percent: int, holds: np.ndarray) -> Iterator[int]:
        """Names of the sets similar to one of this size; ``holds`` marks its n-grams, which are numbers in the common order."""
        todo = [(self, 0)]
        while todo:
            at, before = todo.pop()
            for branch in at.branches.values():
                overlap = before + int(np.count_nonzero(holds[branch.run]))
                left = len(ngrams) - int(np.searchsorted(ngrams, branch.run[-1], "right"))
                if (overlap + min(left, branch.longest)) * (100 + percent) < (size + branch.least) * percent:
                    continue  # not even the smallest set beyond here can share enough
                yield from (name for name, n in branch.ends if overlap * (100 + percent) >= (size + n) * percent)
                todo.append((branch, overlap))


def tree_links(nodes: list[int], sizes: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all similar sets of a group into components."""
    if len(nodes) < 2:
        return []
    names, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    parts = np.split(len(names) - 1 - numbers, np.cumsum([len(s) for s in sets])[:-1])
    tree, part, links = Tree(parts[0][:0], sizes[0]), list(range(len(nodes))), []

    def root(i: int) -> int:
        while part[i] != i:
            part[i] = i = part[part[i]]
        return i

    holds, apart = np.zeros(len(names), bool), 0
    for i, (ngrams, size) in enumerate(zip(parts, sizes)):
        holds[ngrams] = True
        apart += 1
        for j in tree.similar(ngrams, size, percent, holds):
            if root(i) != root(j):
                part[root(i)] = root(j)
                links.append((nodes[i], nodes[j]))
                apart -= 1
            if apart == 1:
                break
        holds[ngrams] = False
        tree.add(ngrams, i, size)
    return links


def join(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Links among the sets that the ``pairs`` (a, b) bring together: all sets that go to one ``b`` share a tree, or several if they are many."""
    sized = pairs.join(sets.select(F.col("node").alias("b"), "n"), "b")
    trees = sized.groupBy("b").agg((F.sum("n") / TREE + 1).cast("int").alias("trees"))
    sent = sized.join(trees, "b").select(F.col("a").alias("node"), "b", F.pmod(F.xxhash64("a"), F.col("trees")).alias("tree"))
    sent = sent.union(sent.select("b", "b", "tree")).distinct()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> pa.RecordBatch:
            links = tree_links(*group, percent)
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

        group, of = ([], [], []), None
        for b in slices(batches, "ngrams"):
            values, ends = b.column("ngrams").flatten().to_numpy(), b.column("ngrams").offsets.to_numpy()
            for i, row in enumerate(zip(*(b.column(c).to_pylist() for c in ("node", "n", "b", "tree")))):
                if row[2:] != of:
                    yield found()
                    group, of = ([], [], []), row[2:]
                for held, x in zip(group, (*row[:2], values[ends[i] - ends[0] : ends[i + 1] - ends[0]].copy())):
                    held.append(x)
        yield found()

    together = sets.join(sent, "node").repartition("b", "tree").sortWithinPartitions("b", "tree")
    return together.mapInArrow(run, "a long, b long").checkpoint()


def link(docs: DataFrame, width: int = 4, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) of every row.

    ``n_shingles`` is the size of its set; a text of fewer than ``width`` words
    has one n-gram made of all of them, and a text without words, or null, has
    none and no links. ``component_id`` is the least id in the row's component.
    Rows with equal sets are linked. Rows without an id are linked like others
    and get the id of their component, null if no row of it has one.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("key", F.xxhash64("text"))
    signed = sign(rows, width).checkpoint()
    sets = ordered_sets(rows, linkable(signed, percent).checkpoint(), width).checkpoint()

    # The rarest n-grams of a set: one more than it can lack.
    rare = F.expr(f"size(ngrams) - cast(ceil(n * {percent} / 100) as int) + 1")
    rarest = sets.where(rare > 0).select("node", "n", F.posexplode("ngrams").alias("at", "ngram"), F.size("ngrams").alias("held"), rare.alias("rare"))
    rarest = rarest.where("at >= held - rare").select("ngram", "node", "n", (F.col("at") + 1).alias("rest"))
    least = rarest.groupBy("ngram").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most").select("ngram", "least")
    met = rarest.join(least, "ngram").checkpoint()
    sizes = sets.select(F.col("node").alias("least"), F.col("n").alias("least_n"))
    first = met.where("node != least").select("node", "n", "least").distinct().join(sizes, "least")
    first = first.where(can_link(F.col("n"), F.col("least_n"), F.least("n", "least_n"), percent))
    links = join(sets, first.select(F.col("node").alias("a"), F.col("least").alias("b")), percent)

    # Sets that share a rare n-gram but are still apart. Those outside the largest component of an n-gram look for partners.
    at = met.join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    main = at.groupBy("ngram", "root").agg(F.count("*").alias("sets")).groupBy("ngram").agg(F.count("*").alias("roots"), F.max(F.struct("sets", "root"))["root"].alias("main"))
    open_ = at.join(main.where("roots > 1"), "ngram").checkpoint()
    x, y = open_.where("root != main").alias("x"), open_.alias("y")
    apart = (F.col("x.ngram") == F.col("y.ngram")) & (F.col("x.root") != F.col("y.root")) & (F.col("x.node") != F.col("x.least")) & (F.col("y.node") != F.col("y.least"))
    left = x.join(y, apart & can_link(F.col("x.n"), F.col("y.n"), F.least("x.rest", "y.rest"), percent))
    left = left.select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")).distinct().checkpoint()
    roots = components(links.union(join(sets, left, percent)))

    texts = signed.where("n > 0").groupBy("node").agg(F.min("id").alias("least_id"), F.count("*").alias("rows"))
    texts = texts.join(roots, "node", "left").where("rows > 1 or root is not null").withColumn("root", F.coalesce("root", "node"))
    named = texts.join(texts.groupBy("root").agg(F.min("least_id").alias("component_id")), "root").select("node", "component_id", F.lit(True).alias("linked"))
    component = F.when(F.col("linked"), F.col("component_id")).otherwise(F.col("id")).alias("component_id")
    return signed.select("id", "node", "n").join(named, "node", "left").select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component)

"""Document links, ranked search and tokenizer alignment against plain Python.

All texts here are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tessera.llm import alignment, search, shingle_join

ROWS = "doc_id long, text string, rank string, n string"
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def words(n: int, seed: int, letters: str = "abcdefghij") -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice(letters) for _ in range(r.randint(2, 7))) for _ in range(n))


def frame(spark, rows):
    """Documents with two more columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], ROWS).repartition(3)


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, words(20_000, 1)), (4, words(20_000, 1)), (None, "no id"), (5, "one"), (6, "ONE"), (7, "É one"), (8, "é one")]


# Links


def components(rows, width=4, percent=85):
    """Component of every id by comparing every pair."""
    sets = []
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append((i, {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()))
    part = list(range(len(sets)))

    def root(k):
        while part[k] != k:
            k = part[k]
        return k

    for x, (_, a) in enumerate(sets):
        for y, (_, b) in enumerate(sets[:x]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                part[root(x)] = root(y)
    least = defaultdict(list)
    for k, (i, _) in enumerate(sets):
        least[root(k)].append(i)
    ids = {k: min((i for i in group if i is not None), default=None) for k, group in least.items()}
    return sorted((repr(i), len(s), repr(ids[root(k)])) for k, (i, s) in enumerate(sets))


def linked(df):
    return sorted((repr(r["doc_id"]), r["n_shingles"], repr(r["component_id"])) for r in df.collect())


def test_links_equal_those_of_all_pairs(spark):
    """Chains of edits around the threshold, groups of copies, and a long passage shared by texts that are not similar."""
    r, rows = random.Random(2), []
    shared = words(60, 999)
    for k in range(14):
        text = words(r.choice((6, 30, 90)), k).split()
        for _ in range(12 if k < 2 else 5):
            rows.append(" ".join(text))
            for _ in range(r.randint(0, 2)):
                text[r.randrange(len(text))] = "changed"
    rows += [f"{shared} {words(8, 500 + k % 20)} {'end' if k < 20 else 'other'}" for k in range(40)]
    rows = list(enumerate(rows, 10))
    r.shuffle(rows)
    want = components(rows)
    assert len({x[2] for x in want}) < len(rows) - 30
    assert linked(shingle_join.link(frame(spark, rows))) == want


def test_links_of_odd_rows(spark):
    assert linked(shingle_join.link(frame(spark, ODD))) == components(ODD)
    assert shingle_join.link(frame(spark, [])).count() == 0


@pytest.mark.parametrize("percent", [50, 85, 100])
def test_tree_finds_all_similar_sets(percent):
    r = np.random.default_rng(percent)
    base = r.permutation(400)[:60]
    sets = [np.unique(np.append(r.permutation(base)[: r.integers(40, 60)], r.integers(0, 400, r.integers(0, 9))))[::-1] for _ in range(60)]
    names = list(range(60))
    links = shingle_join.tree_links(names, [len(s) for s in sets], sets, percent)
    part = list(names)
    for a, b in links:
        assert 100 * len({*sets[a]} & {*sets[b]}) >= percent * len({*sets[a]} | {*sets[b]})
        part = [part[b] if p == part[a] else p for p in part]
    for a in names:
        for b in names[:a]:
            if 100 * len({*sets[a]} & {*sets[b]}) >= percent * len({*sets[a]} | {*sets[b]}):
                assert part[a] == part[b]


# Search


def ranked(docs, queries, k):
    """(query, rank, id, score) by scoring every document."""
    find = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+").findall
    counts = [(i, Counter(find((t or "").translate(LOWER)))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = []
    for q, text in queries:
        scores = []
        for i, c in counts:
            factor = 75 + 25 * c.total() * n_docs // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * factor)) for t in find((text or "").translate(LOWER)) if c[t])
            if score:
                scores.append((-score, i is None, i or 0))
        out += [(q, rank, None if none else i, -s) for rank, (s, none, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("block, part", [(64, 4096), (4, 50)])
def test_search_equals_scoring_every_document(spark, monkeypatch, block, part):
    monkeypatch.setattr(search, "BLOCK", block)
    monkeypatch.setattr(search, "PART", part)
    r = random.Random(4)
    docs = [(i, " ".join(words(1, int(r.paretovariate(0.5)) % 300) for _ in range(r.randint(0, 60)))) for i in range(700)]
    docs += [(1000 + i, docs[3][1]) for i in range(50)] + ODD  # many equal scores
    r.shuffle(docs)
    queries = [(q, " ".join(words(1, int(r.paretovariate(0.4)) % 300) for _ in range(12))) for q in range(25)]
    queries += [(30, docs[5][1]), (31, None), (32, ""), (33, "unknown!"), (34, "É, one; ONE")]
    got = search.search(frame(spark, docs), spark.createDataFrame(queries + queries[:1], "item_id int, text string"), k=7)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == ranked(docs, queries, 7)


def test_search_rejects_candidates_by_block():
    """The common term's list is not essential, and only the block that can still win is unpacked."""
    n = 4000
    counts = np.ones(n, np.int64)
    counts[1234] = 50
    part = search.Part(np.append(np.repeat(np.arange(n), counts), [7, 1234]), np.append(np.zeros(counts.sum(), np.int64), [1, 1]), np.full(n, 100))
    opened = []
    unpack = search.Postings.unpack
    part.lists[0].unpack = lambda which: opened.extend(which) or unpack(part.lists[0], which)
    rare = int(search.term_score(np.array([1]), np.array([100]))[0]) * 1000
    found, scores = part.search({0: 10, 1: 1000}, rare + 9 * part.lists[0].top)
    assert found.tolist() == [1234] and scores[0] > rare and opened == [1234 // search.BLOCK]


def test_search_without_documents_or_queries(spark):
    docs, queries = frame(spark, ODD), spark.createDataFrame([(1, "one")], "item_id int, text string")
    assert search.search(docs.limit(0), queries).count() == search.search(docs, queries.limit(0)).count() == 0


# Alignment


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def aligned(texts, files):
    """What every text should give, by walking along both sides token by token; encoded by the libraries' own classes."""
    import sentencepiece
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    v, links, out = alignment.loaded(*files), [], []
    for text in texts:
        left, right = (a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        if b"".join(v.bytes_b[i] for i in right) != f" {text}".encode():
            links.append([])
            out.append((0, 0, 0, 0, ""))
            continue
        ends = [set(np.cumsum([len(entries[i]) for i in side]).tolist()) for side, entries in ((left, v.bytes_a), (right, v.bytes_b))]
        owners = [[i for i, t in enumerate(side) for _ in entries[t]] for side, entries in ((left, v.bytes_a), (right, v.bytes_b))]
        pairs = sorted(set(zip(*owners)))
        cuts, groups = sorted(ends[0] & ends[1]), []
        for start, end in zip([0, *cuts], cuts):
            groups.append("|".join(",".join(str(side[i]) for i in sorted({*own[start:end]})) for side, own in ((left, owners[0]), (right, owners[1]))))
        links.append([(left[i], right[j]) for i, j in pairs])
        out.append((len(left), len(right), len(cuts), len(pairs), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(x for some in links for x in some)
    most = defaultdict(int)
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return [(*o[:4], sum(counts[x] == most[x[1]] for x in some), sum(counts[x] for x in some), o[4]) for o, some in zip(out, links)]


@pytest.mark.parametrize("often", [alignment.OFTEN, 0.02, 1])
def test_alignment_equals_a_walk_along_both_sides(spark, monkeypatch, files, often):
    """Whatever share of the pairs is looked up in the tasks, and whatever is left to the join."""
    monkeypatch.setattr(alignment, "OFTEN", often)
    r = random.Random(6)
    texts = ["".join(r.choice(["the ", "of", "ing ", "é", "漢字", "\n", "  ", "x1", "\t", "😀", "<s>", "<|endoftext|>", "'s "]) for _ in range(r.randint(1, 80))) for _ in range(120)]
    rows = [*enumerate(texts, 100), *ODD, (9, "own ▁ sign"), (10, "<0x41>"), (11, "x" * 5000)]
    got = alignment.align(frame(spark, rows), *files)
    want = [(repr(i), *x) for (i, _), x in zip(rows, aligned([t for _, t in rows], files))]
    assert ("9", 0, 0, 0, 0, 0, 0, "") in want
    assert sorted((repr(r[0]), *r[1:]) for r in got.collect()) == sorted(want)


def test_alignment_of_no_documents(spark, files):
    assert alignment.align(frame(spark, ODD).limit(0), *files).count() == 0
    assert {r["n_a"] for r in alignment.align(frame(spark, ODD[:2]), *files).collect()} == {0}

"""Corpus operators against brute force, exact round trips and held-out labels.

All texts, pages and credentials here are made up for the tests.
"""

import gzip
import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import decontamination, fingerprints, html_text, jobs, licenses, near_duplicates, pieces, quality, secrets, sharding, warc
from tessera.llm.texts import shingle_hashes, word_hashes

ROWS = "doc_id long, text string, shard string, score string"


def words(n: int, seed: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empties, a long text, repeated rows, and columns named like results."""
    long = words(30_000, 1)
    texts = [(1, None), (2, ""), (3, "  \n "), (4, long), (4, long), (None, "no id"), (5, "one"), (6, words(40, 2)), (7, words(40, 2))]
    return spark.createDataFrame([(i, t, "x", "y") for i, t in texts], ROWS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], ROWS)


def test_words_and_shingles():
    hashes, ends = word_hashes(pa.array(["a bb a", None, "", " Bb\n"], pa.string()))
    assert ends.tolist() == [0, 3, 3, 3, 4] and hashes[0] == hashes[2] and hashes[1] == hashes[3]
    shingles, ends = shingle_hashes(hashes, ends, 2)
    assert ends.tolist() == [0, 2, 2, 2, 3] and len(set(shingles.tolist())) == 3


def test_placing_is_longest_first():
    assert sharding.place([("a", 5), ("b", 4), ("c", 3), ("d", 3)], 2) == {"a": 0, "b": 1, "c": 1, "d": 0}


def test_shards_hold_groups_and_have_gapless_slots(spark, odd_docs, no_docs):
    r = random.Random(5)
    made = spark.createDataFrame([(i, words(r.randint(1, 60), r.randint(0, 2500))) for i in range(3000)], "doc_id long, text string")
    for docs in (made, odd_docs):
        rows = docs.join(sharding.shard(docs, 4), "doc_id").collect() if docs is made else None
        out = sharding.shard(docs, 4).collect()
        assert len(out) == docs.count()
        for s in {x["shard"] for x in out}:
            slots = sorted(x["slot"] for x in out if x["shard"] == s)
            assert slots == list(range(len(slots)))
        if rows:
            assert len({(x["text"], x["shard"]) for x in rows}) == len({x["text"] for x in rows})
            loads = [sum(x["size"] for x in out if x["shard"] == s) for s in range(4)]
            assert max(loads) < 1.01 * min(loads)
    assert sharding.shard(no_docs).count() == 0


PAGE = """<html><head><title>T</title><script>var a="</p><p>no</p>"</script></head><body class="has-sidebar">
<div class="site-header">A long line about this site that is no part of any article, but longer than most of its lines</div>
<div id="story"><h2>Heading</h2><p>The first &lt;paragraph&gt; of the story is long
enough &amp; has a <a href="x">link</a> in it, so that text surges here.</p><p>Short.</p>
<aside>Subscribe</aside><p>The last paragraph caf&eacute; ends the story with some more words in it</p></div>
<div class="reader-comments"><p>What a great story, I will tell all of my friends about it today</p></div>
<ul><li><a href=a>One</a></li><li><a href=b>Two</a></li></ul></body></html>"""


def test_main_text(spark):
    story = "Heading\n\nThe first <paragraph> of the story is long enough & has a link in it, so that text surges here.\n\nShort.\n\nThe last paragraph café ends the story with some more words in it"
    assert html_text.main_text(PAGE) == story
    assert html_text.main_text(f"<nav>Menu</nav><article>Hm.<form>Name</form></article>{PAGE}") == "Hm."
    assert html_text.main_text("<p>cut off <b") == "cut off"
    pages = spark.createDataFrame([(1, None, "x"), (2, PAGE, "y"), (2, PAGE, "y")], "page_id long, html string, text string")
    assert sorted(tuple(r) for r in html_text.extract(pages).collect()) == [(1, ""), (2, story), (2, story)]
    assert html_text.extract(pages.limit(0)).count() == 0


def test_main_text_without_an_article_element_is_whole():
    long = f"{words(120, 5)}."
    story = ["Heading", "By A. Writer", "Monday", long, "A linked line", long, "Short.", "The closing words."]
    blocks = [f"<p>{x}</p>" for x in story]
    blocks[4] = f"<p><a href=x>{story[4]}</a></p>"
    between = "<div class=ad>Buy this</div>" * 4 + "<form><p>Name</p><p>Address</p></form><nav><p>Menu</p></nav>"
    menu = "<ul><li><a href=a>One</a></li><li><a href=b>Two</a></li><li><a href=c>Three</a></li></ul>"
    page = f"<body>{menu}<div>{''.join(blocks[:6])}{between}{''.join(blocks[6:])}</div>{menu}</body>"
    assert html_text.main_text(page) == "\n\n".join(story)


def test_archive_derivatives_link_to_their_source(spark, tmp_path):
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n<p>caf\xe9</p><p>x</p>"
    rows = [("<urn:uuid:1>", "http://a.example", "2026-01-01T00:00:00Z", block), ("<urn:uuid:2>", None, None, None), ("<urn:uuid:3>", "u", "d", b"HTTP/1.1 404 No\r\n\r\nx")]
    out = warc.derive(spark.createDataFrame(rows, "record_id string, target_uri string, date string, block binary"))
    got = {(r["refers_to"], r["type"]): r for r in out.collect()}
    assert set(got) == {("<urn:uuid:1>", "metadata"), ("<urn:uuid:1>", "conversion"), ("<urn:uuid:2>", "metadata"), ("<urn:uuid:3>", "metadata")}
    text = got["<urn:uuid:1>", "conversion"]
    assert text["content"] == "café\nx" and text["headers"]["WARC-Refers-To"] == "<urn:uuid:1>"
    assert text["headers"]["WARC-Source-Payload-Digest"] == warc.digest(block.partition(b"\r\n\r\n")[2])
    warc.write(out, str(tmp_path / "warc"))
    assert spark.read.option("wholetext", "true").text(str(tmp_path / "warc")).where("value like 'WARC/1.0%'").count() > 0


def test_archive_keeps_all_headers_and_undoes_codings():
    page = "<p>café</p>".encode() * 50
    packed = gzip.compress(page)
    chunks = b"".join(b"%x\r\n%s\r\n" % (len(x), x) for x in (packed[:20], packed[20:])) + b"0\r\n\r\n"
    bodies = {"Content-Encoding: gzip\r\nTransfer-Encoding: chunked": chunks, "Content-Encoding: deflate": zlib.compress(page), "Content-Encoding: gzip": page}
    bodies["Content-Encoding: br"] = pa.compress(page, "brotli", asbytes=True)
    for headers, body in bodies.items():
        block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Own: 1\r\nSet-Cookie: a\r\nSet-Cookie: b\r\n{headers}\r\n\r\n".encode() + body
        about, text = (r[-1] for r in warc.derive_one("<urn:uuid:1>", None, None, block))
        assert text == "\n".join(["café"] * 50)
        for line in ("x-own: 1", "set-cookie: a", "set-cookie: b", *headers.split("\r\n")):
            assert f"http-{line.lower()}\r\n" in about
    assert len(warc.derive_one("<urn:uuid:1>", None, None, b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Encoding: unknown\r\n\r\nx")) == 1


def test_fingerprints_follow_edits(spark, odd_docs, no_docs):
    made = spark.createDataFrame([(i * 3, words(i % 50, i)) for i in range(300)], "doc_id long, text string")
    for docs in (made, odd_docs):
        rows = sorted((r["doc_id"] if r["doc_id"] is not None else 2**63, r["text"] or "") for r in docs.collect())
        want = []
        for (i, a), (_, b) in zip(rows, rows[1:] + rows[:1]):
            k = len(a) // 4
            want.append((i, len(a), hashlib.sha256((a[: len(a) - k] + b[:k]).encode()).hexdigest()))
        got = [(r["doc_id"] if r["doc_id"] is not None else 2**63, r["n_chars"], r["edited_sha256"]) for r in fingerprints.edit_with_next(docs).collect()]
        assert sorted(got) == sorted(want)
    assert fingerprints.edit_with_next(no_docs).count() == 0


def test_fingerprint_search_finds_all_within_radius(spark):
    r = random.Random(9)
    base = [r.getrandbits(128) for _ in range(20)]
    near = [b ^ sum(1 << x for x in r.sample(range(128), r.randint(0, 6))) for b in base for _ in range(5)]
    prints = [f"{x:032x}" for x in {*base, *near}]
    df = spark.createDataFrame([(p,) for p in prints] + [(None,)], "fingerprint string")
    got = {(x["query"], x["found"], x["distance"]) for x in fingerprints.within_radius(df, df, 3).collect()}
    want = {(a, b, d) for a in prints for b in prints if (d := (int(a, 16) ^ int(b, 16)).bit_count()) <= 3}
    assert got == want


def test_near_counts_equal_brute_force(spark):
    r = random.Random(4)
    base = [r.getrandbits(128) for _ in range(8)]
    prints = [b ^ sum(1 << x for x in r.sample(range(128), r.randint(0, 4))) for b in base for _ in range(6)]
    rows = [*enumerate(prints), (100, prints[0]), (100, prints[0]), (None, prints[1])]
    df = spark.createDataFrame([(i, f"{p:032x}") for i, p in rows], "doc_id long, fingerprint string").checkpoint()
    got = [tuple(x) for x in fingerprints.near_counts(df, F.col("doc_id") % 5 == 0).select("doc_id", "n_near").collect()]
    want = [(i, sum((p ^ q).bit_count() <= 3 for _, q in rows) if i is not None and i % 5 == 0 else None) for i, p in rows]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert fingerprints.near_counts(df.limit(0), F.col("doc_id") % 5 == 0).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.vocabulary()


def test_paths_equal_those_of_the_public_library(vocabulary):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model.ParseFromString(f.read())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece, (i, score) in vocabulary["pieces"].items():
        model.pieces[i].score = score
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    r, own = random.Random(3), pieces.Paths(vocabulary)
    texts = ["".join(r.choice("the and of ing\n é漢 tion xyz(){};=  ") for _ in range(r.randint(1, 120))) for _ in range(200)]

    def score(ids):
        return sum(model.pieces[i].score for i in ids)

    for text, ids in zip(texts, own.encode(texts)):
        other = library.encode(text)
        assert ids.tolist() == other or abs(score(ids.tolist()) - score(other)) < 1e-3  # equal paths can tie


def test_chunked_encoding_is_as_good_and_without_loss(spark, vocabulary, odd_docs, no_docs):
    own = ["▁ own sign", "x" * 300, " " * 100 + "a", words(200, 4), "漢字" * 50]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(own, 100)), "doc_id long, text string"))
    whole = pieces.decode(pieces.encode(docs, vocabulary, chunk=10**9), vocabulary)
    cut = pieces.decode(pieces.encode(docs, vocabulary, chunk=64), vocabulary)
    levels = pieces.decode(pieces.encode(docs, vocabulary, chunk=64, together=3), vocabulary)
    want = sorted(map(repr, docs.collect()))
    for out in (whole, cut, levels):
        assert sorted(map(repr, out.select("doc_id", "text").collect())) == want
    scores = {i: s for i, s in vocabulary["pieces"].values()}

    def score(df):
        return sorted((str(r["doc_id"]), round(sum(scores.get(i, -50) for i in r["ids"] or []), 3)) for r in df.collect())

    assert score(whole) == score(cut) == score(levels)
    assert pieces.encode(no_docs, vocabulary).count() == 0


def test_encoding_with_its_decoded_text_takes_one_python_step(spark, vocabulary):
    texts = [None, "", "one", "one", "▁ own sign 漢字", " " * 100 + "a", words(60, 4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    both = pieces.encode(docs, vocabulary, chunk=64, decoded=True)
    apart = pieces.decode(pieces.encode(docs, vocabulary, chunk=64), vocabulary)
    assert both.columns == apart.columns and sorted(map(repr, both.collect())) == sorted(map(repr, apart.collect()))
    short = jobs.encode_texts(docs, vocabulary)._jdf.queryExecution().optimizedPlan().toString().partition("Union")
    assert short[1] and "MapInArrow" not in short[0]  # nothing left to do in Python once the texts are together


def test_filter_by_nodes_keeps_all_wanted_rows_without_python(spark):
    keyed = spark.range(200_000).select(F.xxhash64("id").alias("node"), F.col("id").cast("string").alias("text"))
    wanted = keyed.where("text % 100 = 0").select("node")
    kept = near_duplicates.only(keyed, wanted.union(wanted))
    assert kept.join(wanted, "node").count() == 2_000 and kept.count() < 2_200
    assert "Python" not in kept._jdf.queryExecution().optimizedPlan().toString()


def test_matrices_combine_associatively():
    r = np.random.default_rng(1)
    a, b, c = r.random((3, 5, 5))
    assert np.allclose(pieces.combine(pieces.combine(a, b), c), pieces.combine(a, pieces.combine(b, c)))


def test_quality_on_held_out_labels(spark, data_root, odd_docs, no_docs):
    folder = os.path.join(data_root, "sf0.01")
    scored = jobs.score_quality(spark, folder)
    assert scored.count() == jobs.read(spark, folder, "documents").count()
    held = scored.where("held_out").join(jobs.read(spark, folder, "labels"), "doc_id").collect()
    assert np.mean([r["predicted"] == r["quality"] for r in held]) > 0.93
    labels = spark.createDataFrame([(4, 1), (6, 0), (None, 1), (7, None)], "doc_id long, quality int")
    for known in (labels, labels.limit(0), labels.where("quality = 1")):
        out = quality.score(odd_docs, quality.train(odd_docs, known)).collect()
        assert len(out) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in out)
    assert quality.score(no_docs, quality.train(no_docs, labels)).count() == 0


def test_secrets_report_weak_parts_only_together(spark, odd_docs, no_docs):
    key = "aB3d" * 10
    texts = [f"😀 token: abcdefgh user: bob99 at https://x.example/a and {key} end", "user: bob99 at home", "password: token: abcdefg", f"{key} " + "z" * 300 + " user: bob99"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["s"] for r in secrets.scan(docs).select("doc_id", secrets.listed(F.col("secrets")).alias("s")).collect()}
    assert got == {0: "assign:2:17,login:18:29,endpoint:33:52,key:57:97", 1: "", 2: "", 3: ""}
    clean = {r["doc_id"]: r["text"] for r in secrets.redact(docs).collect()}
    assert clean[0] == "😀 [SECRET] [SECRET] at [SECRET] and [SECRET] end" and clean[1] == texts[1]
    assert sorted(map(repr, secrets.redact(odd_docs).collect())) == sorted(map(repr, odd_docs.collect()))
    assert secrets.scan(no_docs).count() == 0


def test_license_notices(spark, odd_docs, no_docs):
    notice = licenses.NOTICES["GPL-3.0"]
    docs = spark.createDataFrame([(1, f"é {words(50, 3)}\n{notice} end"), (2, words(90, 4)), (3, notice.replace("GNU", "the GNU"))], "doc_id long, text string")
    got = {r["doc_id"]: r for r in licenses.scan(docs, licenses.notices(spark)).collect()}
    assert set(got) == {1, 3} and {r["license"] for r in got.values()} == {"GPL-3.0"}
    text = docs.where("doc_id = 1").first()["text"]
    assert text[got[1]["start"] : got[1]["end"]] == notice and got[1]["coverage"] == 1
    assert licenses.scan(odd_docs, licenses.notices(spark)).count() == licenses.scan(no_docs, licenses.notices(spark)).count() == 0
    assert licenses.scan(docs, licenses.notices(spark).limit(0)).count() == 0


def test_short_notices_and_full_license_texts(spark):
    """Made-up documents around real license wordings."""
    full = {r["license"]: r["text"] for r in licenses.templates(spark).collect() if len(r["text"]) > 600}
    wanted = ["all-rights-reserved", "MIT", "BSD-3-Clause", "CC-BY-SA-4.0", "LGPL-2.1", "AGPL-3.0"]
    lines = ["All rights reserved.", "Released under the MIT License.", "Licensed under the BSD 3-Clause License.", "Licensed under CC BY-SA 4.0.", "licensed under the GNU Lesser General Public License, version 2.1.", "licensed under the GNU Affero General Public License, version 3."]
    # Many surroundings, so that winnowing would discard the only shingle of three words in some.
    rows = [(name, f"{words(5, 10 * k + i)} {line} {words(5, 999 - k - i)}") for i, (name, line) in enumerate(zip(wanted, lines)) for k in range(12)]
    rows += [(name, f"{words(5, 1)} {full[name]} {words(5, 2)}") for name in ("MIT", "BSD-2-Clause", "Apache-2.0", "GPL-2.0")]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = sorted((r["doc_id"], r["license"]) for r in licenses.scan(docs, licenses.templates(spark)).collect())
    assert got == [(i, name) for i, (name, _) in enumerate(rows)]


def test_licenses_with_similar_names_are_told_apart(spark):
    lesser = "licensed under the GNU Lesser General Public License, version 3."
    texts = [lesser, lesser.replace("Lesser", "Affero"), lesser.replace("Lesser ", ""), "Licensed under CC BY-NC 4.0.", "Licensed under CC BY 7.0."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted((r["doc_id"], r["license"]) for r in licenses.scan(docs, licenses.templates(spark)).collect())
    assert got == [(0, "LGPL-3.0"), (1, "AGPL-3.0"), (2, "GPL-3.0"), (3, "CC-BY-NC-4.0")]
    general = licenses.templates(spark).where("license in ('GPL-3.0', 'CC-BY-4.0')")
    got = {(r["doc_id"], r["license"]): r["coverage"] for r in licenses.scan(docs, general).collect()}
    assert got[2, "GPL-3.0"] == 1 and got[0, "GPL-3.0"] < 1 and (3, "CC-BY-4.0") not in got


def test_near_duplicates_against_brute_force(spark, odd_docs, no_docs):
    r, texts = random.Random(8), []
    for k in range(25):
        base = words(120, 100 + k).split()
        for _ in range(12 if k == 0 else 3):
            copy = list(base)
            for _ in range(r.randint(0, 3)):
                copy[r.randrange(120)] = "changed"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    of = {x["doc_id"]: x["class_id"] for x in near_duplicates.classes(docs).collect()}
    sets = [{tuple(t.split()[i : i + 5]) for i in range(116)} for t in texts]
    pairs = [(a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a in of for b in of if a < b]
    close = [(a, b) for a, b, s in pairs if s >= 0.82]
    assert close and np.mean([of[a] == of[b] for a, b in close]) >= 0.98
    assert all(of[a] != of[b] for a, b, s in pairs if s == 0)
    odd = sorted((str(x["doc_id"]), str(x["class_id"]), x["copies"]) for x in near_duplicates.classes(odd_docs).collect())
    assert odd == [("1", "1", 2), ("2", "1", 2), ("3", "3", 1), ("4", "4", 2), ("4", "4", 2), ("5", "5", 1), ("6", "6", 2), ("7", "6", 2), ("None", "None", 1)]
    assert near_duplicates.classes(no_docs).count() == 0


def test_large_bands_lose_no_link(spark):
    """Many pairs of near copies that all share a long passage, so that most bands hold texts of many classes."""
    shared = words(110, 7)
    texts = [f"{shared} {words(70, 500 + k)} {end}" for k in range(60) for end in ("first", "second")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    of = {x["doc_id"]: x["class_id"] for x in near_duplicates.classes(docs).collect()}
    assert of == {i: i - i % 2 for i in range(120)}


def test_filter_between_classes_keeps_every_similar_pair(spark):
    r, texts = random.Random(4), []
    for k in range(12):
        base = words(60, 900 + k % 4).split()
        for _ in range(5):
            texts.append(" ".join("changed" if r.random() < 0.02 else w for w in base))
    texts = sorted(set(texts))
    idf = np.ones(near_duplicates.COUNTERS)
    keyed = spark.createDataFrame(list(enumerate(texts)), "node long, text string")
    roots = {i: i % 7 for i in range(len(texts))}
    unsure = spark.createDataFrame(list(roots.items()), "node long, root long")
    got = {tuple(x) for x in near_duplicates.between_classes(keyed, unsure, idf, 0.8).collect()}
    sets = [(s, near_duplicates.weights(s, n, idf)) for s, n in near_duplicates.shingle_sets(pa.array(texts))]
    want = {(a, b) for a in roots for b in range(a) if roots[a] != roots[b] and near_duplicates.similarity(sets[a], sets[b]) >= 0.8}
    assert want and want <= got and all(roots[a] != roots[b] for a, b in got)


def test_benchmark_passages(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(i, words(20 + i, 50 + i)) for i in range(8)] + [(8, None), (9, "")], "item_id long, text string")
    item = items.where("item_id = 5").first()["text"]
    edited = item.split()
    edited[2] = "other"
    texts = [f"{words(300, 1)} {item.upper()}\n{words(40, 2)}", " ".join(edited) + " " + words(9, 3), words(200, 4), " ".join(item.split()[:12])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r for r in decontamination.find(docs, items).collect()}
    assert set(got) == {(0, 5), (1, 5)}
    assert (got[0, 5]["first_word"], got[0, 5]["n_words"]) == (300, 25) and got[0, 5]["similarity"] == pytest.approx(1)
    assert decontamination.find(odd_docs, items).count() == decontamination.find(no_docs, items).count() == 0
    assert decontamination.find(docs, items.limit(0)).count() == 0


def test_pipeline_judges_rows_without_or_with_repeated_ids_by_their_own_text(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    item = jobs.read(spark, folder, "benchmark").where("length(text) > 100").first()["text"]
    clean, other = words(60, 71), words(60, 72)
    docs = spark.createDataFrame([(None, item), (1, item), (1, clean), (None, other)], "doc_id long, text string")
    named = corpus_pipeline.drop_contaminated(spark, docs.withColumn("row_key", F.lit("own")), folder)
    assert named.columns == ["doc_id", "text", "row_key"] and {r["row_key"] for r in named.collect()} == {"own"}
    kept = corpus_pipeline.drop_contaminated(spark, docs, folder).collect()
    assert {tuple(r) for r in kept} == {(1, clean), (None, other)} and len(kept) == 2
    docs = spark.createDataFrame([(None, clean), (3, clean), (2, clean), (3, other), (3, other), (None, item)], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_a_kind(spark, docs, folder).collect()
    assert {tuple(r) for r in kept} == {(2, clean), (3, other), (None, item)} and len(kept) == 3


def test_quality_as_a_column_equals_the_scored_rows(spark, odd_docs, no_docs):
    model = quality.train(odd_docs, spark.createDataFrame([(4, 1), (6, 0)], "doc_id long, quality int"))
    want = sorted((repr(r["text"]), r["score"]) for r in quality.score(odd_docs, model).collect())
    column = quality.probability(spark, model).alias("p")
    assert sorted((repr(r["text"]), r["p"]) for r in odd_docs.select("text", column).collect()) == want
    assert no_docs.where(quality.probability(spark, model) >= 0).count() == 0


def test_outlines_rule_out_no_similar_pair():
    random = np.random.default_rng(3)
    for size in (1, 40, 3000):
        for kept in (0.5, 0.8, 0.95, 1.0):
            a = np.unique(random.integers(0, 2**63, size, dtype=np.uint64))
            b = np.unique(np.concatenate((a[: int(len(a) * kept)], random.integers(0, 2**63, size - int(size * kept), dtype=np.uint64))))
            sets = [(x, 1 + np.log(random.integers(1, 3, len(x)))) for x in (a, b)]
            alike = near_duplicates.similarity(*sets)
            outlines = [near_duplicates.outline(*x) for x in sets]
            assert near_duplicates.may_be_similar(*outlines, alike).all()
    far = [near_duplicates.outline(np.arange(i, i + 50, dtype=np.uint64) << np.uint64(32), np.ones(50)) for i in (0, 100)]
    assert not near_duplicates.may_be_similar(*far, 0.8).any()


def test_an_aside_without_an_end_tag_hides_only_itself():
    assert html_text.main_text("<article><p class=ad>Buy<p>Real text</article>") == "Real text"
    assert html_text.main_text("<article><ul><li class=promo>Buy<ul><li>now</ul><li>Item</ul><p>End</article>") == "Item\n\nEnd"
    assert html_text.main_text("<main><table><tr><td>Left<td class=ad>Buy<td>Right</table></main><p>Outside") == "Left\n\nRight"
    assert html_text.main_text("<article><div><p class=ad>Buy</div>Text <a>linked</a></article>") == "Text linked"


def test_passages_do_not_depend_on_blocks_of_items(spark, monkeypatch):
    shared = " ".join(f"common{i}" for i in range(25))
    items = spark.createDataFrame([(i, f"{shared} " + " ".join(f"own{i}x{k}" for k in range(25))) for i in range(3)] + [(9, None)], "item_id long, text string")
    text = f"before {shared} " + " ".join(f"own1x{k}" for k in range(21)) + " and after it something else"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    whole = decontamination.find(docs, items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in whole} == {(1, 1)}
    blocks = decontamination.blocks
    monkeypatch.setattr(decontamination, "blocks", lambda x: blocks(x, 1))
    assert decontamination.find(docs, items).collect() == whole

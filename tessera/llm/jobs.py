"""Jobs that apply the corpus operators to whole stored tables.

Each takes the Spark session and the folder holding ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import alignment, decontamination, fingerprints, html_text, licenses, near_duplicates, pieces, quality, search, secrets, sharding, shingle_join
from tessera.llm.texts import bound_batches
from tessera.operators.storage import shared_root
from tessera.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table; the session has a checkpoint folder and bounded batches from then on."""
    shared_root(spark)
    bound_batches(spark)
    return spark.read.parquet(table_path(data_dir, name))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, equal texts together."""
    out = sharding.shard(read(spark, data_dir, "documents"), 24)
    return out.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of an edited version of each, and for every twentieth id how many documents are within 3 bits."""
    prints = fingerprints.edit_with_next(read(spark, data_dir, "documents")).checkpoint()
    return fingerprints.near_counts(prints, F.col("doc_id") % 20 == 0)


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, with its length in code points."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_text.extract(pages).withColumn("n_chars", F.char_length("text").cast("long"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from labels of four fifths of the ids; the others are held out."""
    docs = read(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = quality.train(docs, read(spark, data_dir, "labels").where(~held_out))
    scored = quality.score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.classes(read(spark, data_dir, "documents"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the place of the passage."""
    return decontamination.find(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials of every document: counts by strong kind, a digest of the strong spans, and all spans."""
    found = secrets.scan(read(spark, data_dir, "documents"), keep=["doc_id"])
    strong = F.filter("secrets", lambda s: s["place"] < len(secrets.STRONG))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k[0]))).cast("long").alias(f"n_{k[0]}") for k in secrets.STRONG]
    return found.select("doc_id", *counts, F.sha2(secrets.listed(strong), 256).alias("base_sha256"), secrets.listed(F.col("secrets")).alias("spans"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices and full license texts in every document."""
    return licenses.scan(read(spark, data_dir, "documents"), licenses.templates(spark))


def vocabulary(path: str | None = None) -> dict:
    """The vocabulary at ``path``, by default the one of 32,000 pieces in the folder TOKENIZER_DIR."""
    return pieces.load_vocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encode_texts(docs: DataFrame, vocab: dict) -> DataFrame:
    """Ids of every document, and length and SHA-256 of the text that they decode to."""
    decoded = pieces.encode(docs, vocab, decoded=True)
    return decoded.select(
        "doc_id", "ids", F.coalesce(F.size("ids"), F.lit(0)).cast("long").alias("n_ids"),
        F.char_length("text").cast("long").alias("n_chars"), F.sha2("text", 256).alias("decoded_sha256"),
    )


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as vocabulary ids, decoded again as a proof."""
    return encode_texts(read(spark, data_dir, "documents"), vocabulary())


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that rank highest for each benchmark item: where its subject is covered, copied or not."""
    return search.search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level vocabulary of 50,000 entries and that of 32,000 pieces cut every document."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return alignment.align(read(spark, data_dir, "documents"), *files)


def link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of every document over links between texts that share 85 percent of their runs of four words."""
    return shingle_join.link(read(spark, data_dir, "documents"))

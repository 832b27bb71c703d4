"""A training corpus from raw documents, in five stages.

Each stage takes the session, the documents the stage before it kept, and the
folder with the other tables; its result is written and read again before the
next. Documents have the columns of the ``documents`` table throughout; the
last stage turns them into vocabulary ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, jobs, near_duplicates, quality, secrets
from tessera.operators.storage import shared_root


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = quality.train(docs, jobs.read(spark, sf_dir, "labels"))
    return docs.where(quality.probability(spark, model) >= 0.3)


def with_row_keys(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a unique key, and its column's name; stored so that it stays the same: ids can be null or repeated."""
    key = "row_key"
    while key in docs.columns:
        key += "_"
    path = f"{shared_root(spark)}/rows-{uuid.uuid4()}"
    docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path), key


def keep_one_of_a_kind(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each near-duplicate class; those without an id come last."""
    rows, key = with_row_keys(spark, docs)
    classes = near_duplicates.classes(rows, id_col=key).select(key, "class_id")
    known = classes.join(rows.select(key, "doc_id"), key).checkpoint()
    first = known.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key))[key].alias(key))
    copies = known.select(key).join(first, key, "left_anti")
    return rows.join(copies, key, "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    rows, key = with_row_keys(spark, docs)
    found = decontamination.find(rows, jobs.read(spark, sf_dir, "benchmark"), id_col=key)
    return rows.join(found.select(key).distinct(), key, "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with credentials replaced by a mark, and their length as it is now."""
    clean = secrets.redact(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Vocabulary ids of every document that is left."""
    return jobs.encode_texts(docs, jobs.vocabulary())


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_a_kind),
    ("benchmark passages", drop_contaminated),
    ("secrets", redact_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; their results stay in a new folder below the checkpoint folder."""
    docs = jobs.read(spark, sf_dir, "documents")
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4()}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs

"""From raw documents to packed training sequences.

Five stages, each over all that the one before it kept: drop toxic documents,
keep one of each group of equal texts, keep one of each group of near copies,
mix the sources to target weights, and pack what is left into sequences.  Stages
take and return tables with the columns of ``documents``; the last one returns
the packed pieces.  Between stages the documents are written to the session's
shared checkpoint folder, so a lost executor in a later stage never repeats an
earlier one.  A new run starts over in a new folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.llm import exact_dedup, jaccard_join, mixing, packing, toxicity
from sectorflow.llm.common import labelled_texts, read_table, shared_folder, written
from sectorflow.llm.tokens import default_tokenizer

MADE_IDS = 1 << 62  # ids of rows that came without one start here, so that given ids are smaller and stay


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier fitted on the labelled ones doesn't find toxic; null texts stay."""
    model = toxicity.fit(labelled_texts(docs, read_table(spark, sf_dir, "labels"), "toxic"))
    return docs.where(model.score(F.col("text")) < 0.5)


def with_unique_ids(docs: DataFrame) -> DataFrame:
    """The documents with a doc_id each that no other has.

    Rows that repeat a doc_id with equal text become one.  Of the different texts
    under one doc_id a single one keeps it; the others, and rows without doc_id,
    get an id from MADE_IDS up that follows from their text.
    """
    unclear = written(docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").select(F.col("doc_id").alias("__id")))
    matches = F.col("doc_id").eqNullSafe(F.col("__id"))
    rows = written(docs.join(unclear, matches, "left_semi").groupBy("doc_id", F.sha2(exact_dedup.normalised(F.col("text")), 256).alias("__digest"))
                   .agg(F.min(F.struct(*docs.columns)).alias("__row")))
    owners = rows.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("__digest").alias("__owner"))
    made = F.xxhash64("doc_id", "__digest").bitwiseAND(F.lit(MADE_IDS - 1)) + F.lit(MADE_IDS)
    named = rows.join(owners, "doc_id", "left").withColumn("__id", F.when(F.col("__digest") == F.col("__owner"), F.col("doc_id")).otherwise(made))
    fixed = written(named.select(*[F.col("__id").alias(c) if c == "doc_id" else F.col(f"__row.{c}").alias(c) for c in docs.columns]))
    return docs.join(unclear, matches, "left_anti").unionByName(fixed)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of equal texts; from here on each doc_id is unique."""
    docs = with_unique_ids(docs)
    kept = exact_dedup.exact_duplicates(docs).where("doc_id = keep_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group whose five-word shingles agree by 80 %."""
    kept = jaccard_join.similar_documents(docs, words=5, percent=80).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    taken = mixing.mix(docs).where("copies > 0").select("doc_id", F.col("copies").alias("__copies")).distinct()
    return (docs.join(taken, "doc_id").withColumn("__copies", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
            .select(*docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 1024 tokens; each document is closed by id 0."""
    return packing.pack_documents(docs, default_tokenizer(), end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4()}"
    docs = read_table(spark, sf_dir, "documents")
    for step, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{step}")
        docs = spark.read.parquet(f"{folder}/{step}")
    return docs

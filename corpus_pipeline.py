"""Prepare the stored documents for training: filter, deduplicate, clean and pack them.

``run(spark, folder)`` applies the stages to ``<folder>/documents.parquet``.  Each
stage takes (spark, docs, folder) and works on all that the one before kept.
All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm import curve_packing, decontaminate, line_quality, secret_ledger, simhash
from rentlens.session import new_work_dir
from rentlens.sources.tables import materialize, number_rows, read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
LEAST_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of good quality, by a classifier trained on the labelled ones."""
    field = line_quality.train(docs, read_table(spark, folder, "labels"))
    return docs.select(COLUMNS).where(line_quality.quality_score("text", field) >= LEAST_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each near-duplicate group: one row, also where ids are null or repeated."""
    rows = number_rows(docs.select(COLUMNS), new_work_dir(spark, "near-duplicates"))
    groups = simhash.near_duplicates(rows.select(F.col("row_number").alias("doc_id"), "text"))
    members = rows.select("row_number", "doc_id").join(
        groups.select(F.col("doc_id").alias("row_number"), "component_id"), "row_number")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_number")
    first = members.groupBy("component_id").agg(F.min(order).alias("first")).select("first.row_number")
    return rows.join(first, "row_number", "left_semi").select(COLUMNS)


def remove_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages; those that are mostly such passages go."""
    clean = decontaminate.remove_passages(docs.select(COLUMNS), read_table(spark, folder, "benchmark"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with credentials masked."""
    ledger = new_work_dir(spark, "secret-ledger")
    secret_ledger.create_ledger(spark, ledger)
    # Spans belong to a content, whatever the ids of the rows that hold it.
    found = (secret_ledger.scan(docs, "doc_id", ledger).where(F.size("spans") > 0).select("blob", "spans")
             .dropDuplicates(["blob"]))
    contents = docs.select(*COLUMNS, F.sha2(F.col("text").cast("binary"), 256).alias("blob"))
    masked = contents.join(found, "blob", "left").withColumn(
        "text", F.when(F.col("spans").isNotNull(), secret_ledger.redact(F.col("text"), F.col("spans"))).otherwise(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of at most 2048 token ids, one row per piece of a document."""
    return curve_packing.pack(docs, end_id=1)


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark),
    ("secret scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences; every stage's result is written to the session's shared folder."""
    docs, work = read_table(spark, folder, "documents"), new_work_dir(spark, "corpus-pipeline")
    for i, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, folder), f"{work}/{i}")
    return docs

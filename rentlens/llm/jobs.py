"""The corpus operators applied to the stored tables of a folder.

Each job has the signature ``(spark, folder) -> DataFrame`` and reads whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm import (
    curve_packing, dataset_manifest, decontaminate, host_trust, line_quality, periodic_runs, repeated_bytes, secret_ledger,
    sentence_pieces, simhash, token_files)
from rentlens.session import new_work_dir
from rentlens.sources.tables import read_table

URL_RULES = [host_trust.Rule("allow", "org/"), host_trust.Rule("block", "example.org/es/"),
             host_trust.Rule("block", "example.org/en/1"), host_trust.Rule("allow", "com/fr/"),
             host_trust.Rule("block", "com/de/")]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every stored page by site rules, else by its host's trust."""
    return host_trust.judge_pages(read_table(spark, folder, "pages"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and read back each document's place, length and checksum."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, end_id=2)
    return token_files.read_token_files(spark, path)


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words lie in benchmark passages and of which items."""
    found = decontaminate.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    hit = decontaminate.hit_words()
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))


def secret_spans(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Per document, the places of credentials in its text; contents in the folder ``ledger`` are not scanned again."""
    ledger = ledger or new_work_dir(spark, "secret-ledger")
    secret_ledger.create_ledger(spark, ledger)
    found = secret_ledger.scan(read_table(spark, folder, "documents"), "doc_id", ledger)
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.array_remove(F.array_remove(kinds, a), b)).cast("long").alias(f"n_{kind}")
              for kind, a, b in (("assign", "access", "hex"), ("access", "assign", "hex"), ("hex", "assign", "access"))]
    text = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *counts, F.sha2(text.cast("binary"), 256).alias("base_sha256"), text.alias("spans"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out of training."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")

    def held_out(column="doc_id"):
        return F.crc32(F.col(column).cast("string").cast("binary")) % 5 == 0

    field = line_quality.train(docs, labels.where(~held_out()))
    scored = docs.select("doc_id", line_quality.quality_score("text", field).alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many bytes earlier documents already have, and a digest of the rest."""
    found = repeated_bytes.remove_repeated(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of the corpus lies in sequences of at most 2048."""
    return curve_packing.pack(read_table(spark, folder, "documents"), end_id=1, with_ids=False)


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    found = sentence_pieces.decode(sentence_pieces.encode(read_table(spark, folder, "documents")))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document, its number of periodic runs, the longest one, and digests of all and of the collapsed text."""
    found = periodic_runs.collapse_runs(docs)
    # Of equally long runs the first, then that of the smallest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    found = found.select("doc_id", "runs", "collapsed", longest.alias("top"))
    start, length, period = -F.col("top.col2"), F.col("top.length"), -F.col("top.col3")
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"),
                        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
                        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
                        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def manifest_report(docs: DataFrame, received: Column) -> DataFrame:
    """Per document, its place in the dataset's manifest and whether the row as received agrees with it."""
    found = dataset_manifest.prove(docs, received)
    return found.select("doc_id", "leaf", "subroot", "root", dataset_manifest.proof_digest(F.col("path")).alias("proof_sha256"),
                        "folded_root", "verified")

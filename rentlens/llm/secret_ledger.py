"""Find secrets in every version of every text, scanning each content once.

A text is addressed by its SHA-256.  The ledger, a Parquet folder, keeps the
findings of each (content, rules) pair ever scanned; a run scans only contents
that these rules have not seen, and joins the findings back to all paths.  All
work is DataFrame expressions.

Null texts count as empty and hold nothing.  Copies and repeated rows are scanned
once and reported each.  Offsets are code points, the end exclusive.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"
LEDGER_SCHEMA = f"blob string, rules string, spans {SPANS}"
MARK, CUT, OTHER = "\x01", "\x03", "\x02"
# A fold copies what it has gathered at every step, so results are gathered in blocks of this many.
BLOCK = 100


class Rule(NamedTuple):
    """``lead`` and ``secret`` match in a row; matches whose secret is shorter than ``least`` are dropped.

    No pattern may match control characters.
    """

    kind: str
    lead: str
    secret: str
    least: int


RULES = (
    Rule("assign", r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", r"[A-Za-z0-9+/_.=-]+", 12),
    Rule("access", "", r"AKIA[A-Z0-9]{14,}", 18),
    Rule("hex", "", r"[0-9a-f]{16,}", 16),
)


def rules_version(rules: tuple[Rule, ...]) -> str:
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    """A non-empty array cut into arrays of ``BLOCK``."""
    return _once(items, lambda found: F.transform(
        F.sequence(F.lit(1), F.size(found), F.lit(BLOCK)), lambda i: F.slice(found, i, BLOCK)))


def _spans(text: Column, rank: int, rule: Rule) -> Column:
    """Spans of one rule: matches are put between marks, and the lengths of the pieces give the offsets."""
    plain = F.translate(text, MARK + CUT, OTHER * 2)
    flags, lead = ("(?i)", rule.lead[4:]) if rule.lead.startswith("(?i)") else ("", rule.lead)
    marked = F.regexp_replace(plain, f"{flags}({lead})({rule.secret})", f"{MARK}$1{CUT}$2{MARK}")
    no_spans = F.array().cast(SPANS)

    def width(piece: Column) -> Column:
        return F.length(piece) - F.when(F.instr(piece, CUT) > 0, 1).otherwise(0)

    def step(seen: Column, piece: Column) -> Column:
        cut, end = F.instr(piece, CUT), seen["at"] + width(piece)  # there is no cut between matches
        span = F.struct(seen["at"].alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        found = F.when((cut > 0) & (F.length(piece) - cut >= rule.least), F.concat(seen["found"], F.array(span)))
        return F.struct(end.alias("at"), found.otherwise(seen["found"]).alias("found"))

    def search(blocks: Column) -> Column:
        widths = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda at, piece: at + width(piece)))
        starts = F.aggregate(widths, F.array(F.lit(0)), lambda seen, w: F.concat(seen, F.array(F.element_at(seen, -1) + w)))
        found = F.zip_with(blocks, F.slice(starts, 1, F.size(blocks)), lambda block, at: F.aggregate(
            block, F.struct(at.alias("at"), no_spans.alias("found")), step, lambda s: s["found"]))
        return F.flatten(found)

    return F.when(F.instr(marked, MARK) > 0, _once(_blocks(F.split(marked, MARK, -1)), search)).otherwise(no_spans)


def find_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All spans by start, then in the order of ``rules``."""
    return F.array_sort(F.concat(*(_spans(text, i, r) for i, r in enumerate(rules))))


def create_ledger(spark: SparkSession, folder: str) -> None:
    """A ledger in ``folder``: an empty one, unless there already is one."""
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("ignore").parquet(folder)


def scan(versions: DataFrame, path: str, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(path, blob, spans) of every row of ``versions``, which holds the column ``path`` and ``text``.

    Contents new to these rules are scanned and added to the ledger first.
    """
    spark, version = versions.sparkSession, rules_version(rules)
    texts = versions.select(F.col(path).alias("path"), F.coalesce("text", F.lit("")).alias("text"))
    blobs = texts.select("path", F.sha2(F.col("text").cast("binary"), 256).alias("blob"))
    known = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.col("rules") == version)
    # One holder of each unseen content; the shuffle by content carries no texts.
    unseen = (blobs.join(known, "blob", "left_anti").groupBy("blob")
              .agg(F.min(F.struct(F.col("path").isNull().alias("no_path"), "path")).alias("holder")))
    texts = texts.withColumn("own_blob", F.sha2(F.col("text").cast("binary"), 256))
    chosen = texts.join(unseen, F.col("holder.path").eqNullSafe(texts["path"]) & (F.col("blob") == F.col("own_blob")), "left_semi")
    (chosen.select(F.col("own_blob").alias("blob"), F.lit(version).alias("rules"), find_spans(F.col("text"), rules).alias("spans"))
     .dropDuplicates(["blob"]).write.mode("append").parquet(ledger))
    # Runs at the same time may each have added a content.
    known = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.col("rules") == version).dropDuplicates(["blob"])
    return blobs.join(known.select("blob", "spans"), "blob").select(F.col("path").alias(path), "blob", "spans")


def redact(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with every span of ``spans``, which go by start, replaced by ``mask``; overlapping spans share one."""

    def step(seen: Column, span: Column) -> Column:
        between = F.substr(seen["part"], seen["at"] - seen["part_at"] + 1, F.greatest(span["start"] - seen["at"], F.lit(0)))
        out = F.when(span["start"] >= seen["at"], F.concat(seen["out"], between, F.lit(mask))).otherwise(seen["out"])
        return F.struct(F.greatest(seen["at"], span["end"]).alias("at"), seen["part_at"].alias("part_at"),
                        seen["part"].alias("part"), out.alias("out"), seen["done"].alias("done"))

    def block_step(seen: Column, block: Column) -> Column:
        # Only the part of the text up to the block's last start is searched for its spans.
        part = F.substr(text, seen["at"] + 1, F.greatest(F.element_at(block, -1)["start"] - seen["at"], F.lit(0)))
        start = F.struct(seen["at"].alias("at"), seen["at"].alias("part_at"), part.alias("part"), F.lit("").alias("out"), seen["done"].alias("done"))
        return F.aggregate(block, start, step, lambda s: F.struct(s["at"].alias("at"), F.concat(s["done"], F.array(s["out"])).alias("done")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("done"))
    masked = F.aggregate(_blocks(spans), start, block_step, lambda s: F.concat(F.array_join(s["done"], ""), F.substr(text, s["at"] + 1)))
    return F.when(F.size(spans) > 0, masked).otherwise(text)

"""Rent drops of saved postings, reported as crawler files land.

Landed records of saved postings are grouped by posting; Spark keeps each posting's
records as keyed state in the query's checkpoint, beginning with its stored rent.  A
posting's drops depend only on its records in the order of file and line, so a file
that lands late may change drops that were reported before it.  The output is
append-only: each row reports a drop (``change`` 1) or takes one back (-1), and
:func:`current_alerts` gives those that stand.  Files landing in order never take one
back.  The file sink commits with the checkpoint, so a restart loses and repeats none.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rentlens.operators import normalize as N
from rentlens.schema import LINE_SCHEMA

LEAST_DROP = 0.005  # stored prices carry rounding
DROP_SCHEMA = ("postingid string, file_name string, line_no long, posted_micros long, old_price double, new_price double, "
               "change int")
ALERT_COLUMNS = ["userid", "postingid", "file_name", "line_no", "posted", "old_price", "new_price"]


def price_drops(stored: tuple[int, float | None] | None, records: list[list]) -> list[tuple]:
    """Drops among one posting's ``records`` (file, line, posted, price), which are in landing order.

    A record becomes current unless it was posted before the current one; it is a drop
    when its price lies below that of the record it replaces.  ``stored`` is the (posted,
    price) the posting starts with, or None.
    """
    current, found = stored, []
    for file_name, line_no, posted, price in records:
        if current and posted < current[0]:
            continue
        old = current[1] if current else None
        if old is not None and price is not None and old - price > LEAST_DROP:
            found.append((file_name, line_no, posted, old, price))
        current = posted, price
    return found


def _number(x: float) -> float | None:
    return None if x is None or math.isnan(x) else float(x)


def follow_posting(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add a posting's newly landed records to its state and report what that changes."""
    landed = pd.concat(list(batches))
    if state.exists:
        stored, known = json.loads(state.get[0])
    else:
        first = landed.iloc[0]
        stored = None if pd.isna(first.stored_posted) else [int(first.stored_posted), _number(first.stored_price)]
        known = []
    fresh = {(f, int(n)): [f, int(n), int(t), _number(p)]
             for f, n, t, p in zip(landed.file_name, landed.line_no, landed.posted_micros, landed.price)}
    records = sorted(({(r[0], r[1]): r for r in known} | fresh).values(), key=lambda r: (r[0], r[1]))
    state.update((json.dumps([stored, records]),))
    before, after = set(price_drops(stored, known)), set(price_drops(stored, records))
    rows = [(key[0], *drop, 1) for drop in sorted(after - before)] + [(key[0], *drop, -1) for drop in sorted(before - after)]
    yield pd.DataFrame(rows, columns=[c.split()[0] for c in DROP_SCHEMA.split(", ")])


def start_alert_stream(spark: SparkSession, landing_dir: str, store: DataFrame, saved: DataFrame, output_dir: str,
                       checkpoint_dir: str, files_per_batch: int | None = None, available_now: bool = True,
                       file_format: str = "parquet") -> StreamingQuery:
    """Start the stream that reports rent drops of ``saved`` (userid, postingid) postings.

    Files under ``landing_dir`` hold rows ``file_name, line_no, line``.  ``store`` gives the
    rents that postings have before their first landed record.
    """
    reader = spark.readStream.schema(LINE_SCHEMA).format(file_format)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    saved = saved.select("userid", "postingid").distinct()
    valid = N.normalize_listings(N.parse_json_lines(reader.load(landing_dir)))
    stored = saved.select("postingid").distinct().join(store.select(
        "postingid", F.unix_micros("posted").alias("stored_posted"), F.col("price").alias("stored_price")), "postingid", "left")
    records = valid.select("postingid", "file_name", "line_no", F.unix_micros("posted").alias("posted_micros"), "price")
    drops = records.join(stored, "postingid").groupBy("postingid").applyInPandasWithState(
        follow_posting, DROP_SCHEMA, "records string", "append", GroupStateTimeout.NoTimeout)
    alerts = drops.join(saved, "postingid").select(
        "userid", "postingid", "file_name", "line_no", F.timestamp_micros("posted_micros").alias("posted"),
        "old_price", "new_price", "change")
    writer = (alerts.writeStream.format("parquet").outputMode("append")
              .option("path", output_dir).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The alerts that stand: one row per user and drop."""
    log = spark.read.parquet(output_dir)
    return log.groupBy(ALERT_COLUMNS).agg(F.sum("change").alias("_n")).where("_n > 0").select(ALERT_COLUMNS)

"""Which slots have all their counter files: published as soon as that is known.

A stream of landed files keeps, per slot and server, the expected files that
have landed.  When the last one lands, the count is published at once; a timer
publishes the others when the slot's time is up.  A count is published once and
never revised, so the state remembers which ones are out.

Files are read in the order in which they landed.  What counts is the landing
time in their rows, not the moment of reading, so stopping between any two files
changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from heatgrid.operators.manifest import expected_file_name, matched_files
from heatgrid.sources.tables import path_exists
from heatgrid.streaming.slots import DEFAULT_LAG_MINUTES, SLOT_MINUTES

COUNTS = "slot timestamp, enm string, expected long, landed long, complete boolean, published_at timestamp"
#: The same with times in milliseconds, as the state keeps them.
KEPT = "slot long, enm string, expected long, landed long, complete boolean, published_at long"
FILES = "slot timestamp, enm string, path string, landed_at timestamp"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"


class SlotFiles(StatefulProcessor):
    """The files of one slot and server: (slot, enm) -> at most one published count.

    A slot's files are read from the state and written to it together, as a call for each takes most of the time.
    """

    def __init__(self, expected: dict[str, int], minutes: int):
        self.expected, self.time = expected, 60_000 * minutes

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.files = handle.getListState("files", "path string, landed long")
        self.state = handle.getValueState("state", "state string")

    def _published(self, key: tuple, landed: int, at: int) -> Iterator[pd.DataFrame]:
        self.files.clear()
        self.state.update(("published",))
        slot, enm = key
        row = [slot, enm, self.expected[enm], landed, landed == self.expected[enm], at]
        yield pd.DataFrame([row], columns=["slot", "enm", "expected", "landed", "complete", "published_at"])

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        state = self.state.get()
        if state and state[0] == "published":
            return
        end = key[0] + self.time
        parts = [part.loc[part["path"].notna() & (part["landed"] <= end), ["path", "landed"]] for part in rows]
        new = pd.concat(parts)
        known = dict(self.files.get()) if state else {}
        before = dict(known)
        for path, landed in new.groupby("path")["landed"].min().items():
            known[path] = min(landed, known.get(path, landed))
        if len(known) == self.expected[key[1]]:
            yield from self._published(key, len(known), max(known.values()))
            return
        if known != before:
            self.files.put(list(known.items()))
        if not state:
            self.state.update(("open",))
            # A file that lands right at the end is in time.
            self.handle.registerTimer(end + 1)

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if self.state.get()[0] == "open":
            yield from self._published(key, sum(1 for _ in self.files.get()), expiredTimerInfo.getExpiryTimeInMs() - 1)


def _write(counts: DataFrame, batch_id: int, base: str) -> None:
    """Write a micro-batch's counts to its own folder; the same batch run again replaces them."""
    rows = counts.withColumn("batch_id", F.lit(batch_id).cast("long"))
    rows.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{base}/counts")


def run_completeness(
    spark: SparkSession,
    source: str,
    manifest: DataFrame,
    base: str,
    lag_minutes: int = DEFAULT_LAG_MINUTES,
    now: dt.datetime | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Read the landed files available under ``source`` and publish what is known of their slots; then stop.

    State and results live under ``base``.  Time goes on with the landing times
    that are read.  ``now`` tells that it is later than that, so slots whose time
    is up are published though nothing has landed since.
    """
    servers = {r.enm: r["count"] for r in manifest.select("enm", "root", "name").distinct().groupBy("enm").count().collect()}
    if now is not None or not path_exists(spark, f"{base}/clock"):
        # A well-named file of no server: it moves the time on and is then left out.
        start = dt.datetime(1970, 1, 2)
        tick = spark.createDataFrame([(start, "", now or start)], "slot timestamp, enm string, landed_at timestamp")
        path = F.concat(F.lit("/none/none/"), expected_file_name(F.col("slot"), F.lit("none")))
        tick.select("slot", "enm", path.alias("path"), "landed_at").write.mode("append").parquet(f"{base}/clock")
    reader = spark.readStream.schema(FILES)
    files = reader.options(**({"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {})).parquet(source)
    timed = files.unionByName(spark.readStream.schema(FILES).parquet(f"{base}/clock")).withWatermark("landed_at", "1 millisecond")
    landed = matched_files(timed.withColumn("du_type", F.lit(None)), manifest.select("enm", "root", "name").distinct())
    # The first file of a slot opens it for every server.
    to = F.explode(F.array(*map(F.lit, sorted(servers)))) if servers else F.lit(None).cast("string")
    events = landed.select("slot", "landed_at", F.col("enm").alias("own"), "path", to.alias("enm")).select(
        F.unix_millis("slot").alias("slot"), "enm", F.when(F.col("own") == F.col("enm"), F.col("path")).alias("path"), F.unix_millis("landed_at").alias("landed"), "landed_at"
    )
    counts = events.groupBy("slot", "enm").transformWithStateInPandas(
        SlotFiles(servers, SLOT_MINUTES + lag_minutes), KEPT, "Append", "EventTime"
    )
    counts = counts.withColumns({c: F.timestamp_millis(c) for c in ("slot", "published_at")})
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        query = (
            counts.writeStream.option("checkpointLocation", f"{base}/checkpoint")
            .foreachBatch(lambda rows, batch_id: _write(rows, batch_id, base))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        spark.conf.set(PROVIDER, before)


def published_counts(spark: SparkSession, base: str) -> DataFrame:
    """All counts published so far: slot, enm, expected, landed, complete, published_at."""
    if not path_exists(spark, f"{base}/counts"):
        return spark.createDataFrame([], COUNTS)
    return spark.read.schema(f"{COUNTS}, batch_id long").parquet(f"{base}/counts").drop("batch_id")

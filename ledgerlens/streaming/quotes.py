"""Quote snapshot kept current from a stream of vendor payloads.

A streaming aggregation keeps, per upper-cased ticker, the payload with the
latest fetch (ties: the payload text sorting last) in the state store; each
micro-batch's changed tickers are merged into a versioned snapshot.  A late,
older payload never wins the maximum, so it never replaces a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans.store import VersionedTable
from ledgerlens.sources.quotes import QUOTE_FIELDS, normalize_payloads

PAYLOAD_SCHEMA = "ticker string, fetched_at timestamp, payload string"


def quote_refresh_stream(
    spark: SparkSession, source_dir: str, snapshot_root: str, checkpoint: str,
    file_pattern: str = "*.parquet", max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the stream over the landed payload files and return the typed snapshot."""
    from ledgerlens.streaming.facts import landing_stream

    source = landing_stream(spark, PAYLOAD_SCHEMA, source_dir, file_pattern, max_files_per_trigger)
    latest = source.groupBy(F.upper("ticker").alias("ticker")).agg(
        F.max(F.struct("fetched_at", "payload")).alias("w")
    )
    table = VersionedTable(spark, snapshot_root)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        changed = batch.select("ticker", "w.fetched_at", "w.payload")
        previous = table.read(before=epoch_id + 1)
        if previous is not None:
            changed = previous.select("ticker", "fetched_at", "payload").unionByName(changed)
            changed = changed.groupBy("ticker").agg(F.max(F.struct("fetched_at", "payload")).alias("w")).select(
                "ticker", "w.fetched_at", "w.payload"
            )
        table.write(changed, seq=epoch_id + 1)

    q = (latest.writeStream.outputMode("update").foreachBatch(merge)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    snapshot = table.read()
    if snapshot is None:
        snapshot = spark.createDataFrame([], PAYLOAD_SCHEMA)
    return normalize_payloads(snapshot).select("ticker", "fetched_at", *QUOTE_FIELDS)

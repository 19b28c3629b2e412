"""Streaming ingest of landing files.

The stream's rows are landed lines: ``file_id, path, source_id, arrived_at,
line_no, value`` (see :data:`trafficlens.schema.LANDED_LINE_SCHEMA`), from a
folder of text files (:func:`trafficlens.sources.landing.read_landing_folder`)
or any file source with that schema.  Each batch keeps the first delivery of
every path not seen by an earlier batch, parses its lines, and writes accepted
packets, quarantined lines and a log of its files.  The packet table can itself
be read as a stream: a batch's packets appear at once and never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.functions.fields import file_opened_at
from trafficlens.functions.timefn import MICROS, floor_micros, micros
from trafficlens.operators.parse import parse_packets
from trafficlens.streaming.marks import Mark, exists, make_folder, mark_of, save_mark, triggered, write_batch

PACKET_COLUMNS = [
    "file_id", "line_no", "source_id", "arrived_at",
    "packet_id", "ip_version", "src_ip", "dst_ip", "protocol", "size_kb",
]
QUARANTINE_COLUMNS = ["file_id", "path", "line_no", "source_id", "arrived_at", "value", "reject_reason"]
# Stored packets also have the second their file was opened, and the latest such second
# among the files with packets that arrived before it.
STORED_SCHEMA = (
    "file_id BIGINT, line_no INT, source_id BIGINT, arrived_at TIMESTAMP, packet_id BIGINT, ip_version STRING, "
    "src_ip STRING, dst_ip STRING, protocol STRING, size_kb DECIMAL(18,6), opened_at TIMESTAMP, seen_until TIMESTAMP"
)
LOG_HOURS = 3600 * MICROS


def new_files(batch: DataFrame, root: str, batch_id: int) -> DataFrame:
    """First delivery of each path in the batch whose path no earlier batch took.

    The log of files is stored by the hour a file was opened, so a batch reads only the
    hours that its own files come from.
    """
    opened = micros(F.coalesce(file_opened_at(F.col("path")), F.lit(0).cast("timestamp")))
    files = batch.groupBy("path").agg(F.min(F.struct("arrived_at", "file_id", "source_id")).alias("f")).select(
        "path", "f.*", floor_micros(opened, LOG_HOURS).alias("opened_hour")
    )
    if exists(batch.sparkSession, f"{root}/files"):
        hours = [row[0] for row in files.select("opened_hour").distinct().collect()]
        log = batch.sparkSession.read.parquet(f"{root}/files").where(F.col("opened_hour").isin(hours))
        files = files.join(log.where(F.col("batch_id") < batch_id).select("path"), "path", "left_anti")
    return files


def opened_before(files: DataFrame, before_us: int | None) -> DataFrame:
    """``seen_until`` of each file: the latest ``opened_at`` of the files that arrived earlier.

    The latest second of earlier minutes and that within a file's own minute are found
    apart, so files are never sorted in one task; only the minutes of a batch are.
    """
    rows = Window.unboundedPreceding, -1
    minute = files.withColumn("minute", floor_micros(micros("arrived_at"), 60 * MICROS))
    within = F.max("opened_at").over(Window.partitionBy("minute").orderBy("arrived_at", "file_id").rowsBetween(*rows))
    earlier = minute.groupBy("minute").agg(F.max("opened_at").alias("latest")).select(
        "minute", F.max("latest").over(Window.orderBy("minute").rowsBetween(*rows)).alias("earlier"))
    start = F.timestamp_micros(F.lit(before_us).cast("bigint"))
    return minute.withColumn("within", within).join(earlier, "minute").select(
        "file_id", "opened_at", F.greatest("within", "earlier", start).alias("seen_until"))


def ingest_batch(batch: DataFrame, root: str, batch_id: int) -> None:
    """Ingest one batch of landed lines.

    The packets come last and appear as a whole.  A batch that is tried again once they
    are there changes nothing, since readers may have seen them; before that it rewrites
    all it has written.
    """
    spark = batch.sparkSession
    if exists(spark, f"{root}/packets/batch_id={batch_id}"):
        return
    files = new_files(batch, root, batch_id).persist()
    parsed = parse_packets(batch.join(files.select("file_id"), "file_id", "left_semi")).persist()
    packets = parsed.where(F.col("reject_reason").isNull())
    timed = packets.select("file_id", "arrived_at", file_opened_at(F.col("path")).alias("opened_at")).distinct().where(
        "opened_at is not null").persist()
    before = mark_of(spark, f"{root}/seen", batch_id - 1).upto_us
    latest = timed.agg(F.max(micros("opened_at"))).first()[0]
    write_batch(parsed.where(F.col("reject_reason").isNotNull()).select(QUARANTINE_COLUMNS), f"{root}/quarantine", batch_id)
    write_batch(files, f"{root}/files", batch_id, ("opened_hour",))
    save_mark(spark, f"{root}/seen", batch_id, Mark(max((t for t in (before, latest) if t is not None), default=None)))
    write_batch(packets.select(PACKET_COLUMNS).join(opened_before(timed, before), "file_id", "left"), f"{root}/packets", batch_id)
    for held in (files, parsed, timed):
        held.unpersist()


def stored_packets(spark: SparkSession, root: str, streaming: bool = False) -> DataFrame:
    """The packet table, or the stream of packets that are added to it."""
    reader = spark.readStream if streaming else spark.read
    return reader.schema(STORED_SCHEMA).parquet(make_folder(spark, f"{root}/packets"))


def run_ingest(lines: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Start the ingest stream; with ``available_now`` it stops once drained."""
    writer = lines.writeStream.foreachBatch(lambda df, batch_id: ingest_batch(df, root, batch_id))
    return triggered(writer.option("checkpointLocation", checkpoint), available_now).start()

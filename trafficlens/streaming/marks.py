"""What one batch of a stream leaves to the next."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.sources.results import replace_partitions

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class Mark(NamedTuple):
    """How far a stream has come, in microseconds, and the rules it has answered till there."""

    upto_us: int | None = None
    rules: tuple[int, ...] = ()


def save_mark(spark: SparkSession, path: str, batch_id: int, mark: Mark) -> None:
    row = spark.createDataFrame([(mark.upto_us, list(mark.rules))], "upto_us BIGINT, rules ARRAY<BIGINT>")
    row.coalesce(1).write.mode("overwrite").parquet(f"{path}/{batch_id}")


def mark_of(spark: SparkSession, path: str, batch_id: int) -> Mark:
    """The mark of one batch; what came before the first batch is empty.

    Each batch has a folder of its own, so finding the last mark takes as long after a year
    as after a minute.
    """
    if batch_id < 0:
        return Mark()
    upto_us, rules = spark.read.parquet(f"{path}/{batch_id}").first()
    return Mark(upto_us, tuple(rules))


def write_batch(df: DataFrame, path: str, batch_id: int, by: tuple[str, ...] = ()) -> None:
    """Write a batch's rows in place of those that an earlier try of the batch left.

    Rows that share the columns ``by`` go to one file.
    """
    df = df.repartition(*by) if by else df
    replace_partitions(df.withColumn("batch_id", F.lit(batch_id)), path, [*by, "batch_id"])


def exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def triggered(writer, available_now: bool):
    """Stop once all that has arrived is done, or go on and look every second."""
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")


def list_in_few_tasks(spark: SparkSession) -> None:
    """From now on the session looks up files in no more tasks than a shuffle has.

    Spark's default is a task for each new file of a stream, which takes longer than reading
    small files.  File streams look at this setting whenever they list, so it stays.
    """
    spark.conf.set(LISTING_TASKS, spark.conf.get("spark.sql.shuffle.partitions"))


def make_folder(spark: SparkSession, path: str) -> str:
    """A folder that a stream can watch before anything is in it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(target)
    return path


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Let all files of a folder appear at once under another name."""
    old, new = (spark._jvm.org.apache.hadoop.fs.Path(path) for path in (source, target))
    if not old.getFileSystem(spark._jsc.hadoopConfiguration()).rename(old, new):
        raise OSError(f"{source} can't be moved to {target}")

"""Tables that a job writes for itself while it runs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from trafficlens.session import checkpoint_root

#: Tasks hold a row group at a time when they write or read, and whole texts make wide rows.
ROW_GROUP_BYTES = 4 << 20


def settled(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Later steps then start from stored rows: a lost executor costs its own tasks
    only, and a frame that is used several times is computed once.  The results of
    a job are lazy and may still read these tables, so they are left to whoever
    clears the checkpoint folder.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return spark.read.schema(df.schema).parquet(path)

"""Continuous quality of incoming sale lines per sale day.

Sale lines arrive as files; each line is matched against the static store
dimension and counted into its sale day.  There is no watermark: a line is
never dropped for lateness, and a late line updates its day's row.  The state
holds one small row per sale day.  In update mode each micro-batch emits only
the days it changed; they are written keyed by batch id, and the current
result is the latest row of every day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.streaming.common import latest_per_key, read_epochs, write_epoch

DAILY_SCHEMA = ("ss_sold_date_sk int, n_rows bigint, null_store bigint, orphan_store bigint, "
                "bad_quantity bigint, above_list bigint")


def daily_quality(sales: DataFrame, store: DataFrame) -> DataFrame:
    """Per sale day: lines, NULL store keys, unknown store keys, bad quantities, prices above list.

    Works on a batch or a streaming ``sales``; ``store`` is static.  Only the
    distinct store keys of the dimension are joined (the dimension is small
    and fixed, so Spark broadcasts it by size).
    """
    keys = store.select(F.col("s_store_sk").alias("_sk")).distinct().withColumn("_known", F.lit(True))
    j = sales.join(keys, sales["ss_store_sk"] == keys["_sk"], "left")
    return j.groupBy("ss_sold_date_sk").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("ss_store_sk").isNull()).alias("null_store"),
        F.count_if(F.col("ss_store_sk").isNotNull() & F.col("_known").isNull()).alias("orphan_store"),
        F.count_if(F.col("ss_quantity") <= 0).alias("bad_quantity"),
        F.count_if(F.col("ss_sales_price") > F.col("ss_list_price")).alias("above_list"))


def start_daily_quality(sales_stream: DataFrame, store: DataFrame, checkpoint: str, sink: str,
                        available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the stream; state and progress are kept in ``checkpoint``."""
    agg = daily_quality(sales_stream, store)
    writer = (agg.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, epoch: write_epoch(df, sink, epoch)))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_daily_quality(spark: SparkSession, sink: str) -> DataFrame:
    """Current per-day rows: the latest emitted row of every sale day."""
    epochs = read_epochs(spark, sink, DAILY_SCHEMA)
    if epochs is None:
        return spark.createDataFrame([], DAILY_SCHEMA)
    return latest_per_key(epochs, "ss_sold_date_sk").select(*[c.split()[0] for c in DAILY_SCHEMA.split(", ")])

"""Ledger balances kept current while review events stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from peerlens.plans.storage import exists
from peerlens.streaming import batch_folder


def start_points_stream(
    reviews: DataFrame, checks: DataFrame, ledger: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Count review Starts per (reviewer, reviewed) as they arrive and publish balances.

    ``reviews`` is a streaming DataFrame; ``checks`` and ``ledger`` are static.
    The stream joins each Start to its check (stream-static), keeps a running
    count per pair in the state store, and for every micro-batch writes the
    new balance of each ledger row whose pair changed to
    ``<output>/batch=<id>``.
    """
    chk = checks.select(F.col("id").alias("check_id"), F.col("peer").alias("checked_peer")).dropDuplicates(["check_id"])
    counts = (
        reviews.where(F.col("state") == "Start")
        .select("check_id", "checking_peer")
        .join(chk, "check_id", "inner")
        .groupBy("checking_peer", "checked_peer")
        .agg(F.count(F.lit(1)).alias("added"))
    )
    opening = ledger.select("id", "checking_peer", "checked_peer", "points_amount")

    def publish(batch: DataFrame, batch_id: int) -> None:
        balances = opening.join(batch, ["checking_peer", "checked_peer"], "inner").select(
            "id", "checking_peer", "checked_peer", (F.col("points_amount") + F.col("added")).alias("points_amount")
        )
        balances.write.mode("overwrite").parquet(batch_folder(output, batch_id))

    writer = counts.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def current_balances(spark: SparkSession, ledger: DataFrame, output: str) -> DataFrame:
    """The ledger with the latest streamed balance of every row that changed.

    Columns: id, checking_peer, checked_peer, points_amount.
    """
    if not exists(spark, output):
        return ledger.select("id", "checking_peer", "checked_peer", "points_amount")
    published = spark.read.parquet(output)
    latest = published.withColumn(
        "_last", F.max("batch").over(Window.partitionBy("id"))
    ).where(F.col("batch") == F.col("_last")).select("id", F.col("points_amount").alias("_new")).dropDuplicates(["id"])
    return ledger.join(latest, "id", "left").select(
        "id",
        "checking_peer",
        "checked_peer",
        F.when(F.col("_new").isNotNull() | F.col("points_amount").isNull(), F.col("_new")).otherwise(F.col("points_amount")).alias("points_amount"),
    )

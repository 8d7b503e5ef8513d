"""XP awards admitted or rejected as they stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from peerlens.operators.integrity import award_eligible_checks, judge_awards
from peerlens.plans.storage import exists
from peerlens.streaming import batch_folder


def start_xp_stream(
    awards: DataFrame,
    checks: DataFrame,
    tasks: DataFrame,
    reviews: DataFrame,
    autotests: DataFrame,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Judge streamed awards against the static tables; verdicts go to ``<output>/batch=<id>``.

    The eligible checks are computed once from the static reviews and
    autotests; each award then passes through stateless stream-static joins.
    """
    eligible = award_eligible_checks(reviews, autotests)
    judged = judge_awards(awards, eligible, checks, tasks)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(output, batch_id))

    writer = judged.writeStream.outputMode("append").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def streamed_awards(spark: SparkSession, output: str) -> DataFrame:
    """All award verdicts published so far, one row per award id (equal ids are equal rows).

    Columns: id, check_id, xp_amount, accepted, reason.
    """
    if not exists(spark, output):
        return spark.createDataFrame([], "id long, check_id long, xp_amount long, accepted boolean, reason string")
    return spark.read.parquet(output).drop("batch").dropDuplicates(["id"])

"""Badge events admitted or rejected as they stream in.

Every micro-batch is judged like a stored table (see
:mod:`peerlens.operators.gate_order`), going on from a summary of the rows
accepted before on each learner's day.  Each batch writes the summaries of the
days that it touched beside its verdicts, and every ``FULL_EVERY`` batches all
of them, so that a batch reads few files however long the stream has run.  A
late event of an old day still finds its summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from peerlens.operators.gate_order import DAY, admit_gate_events, day_summaries, merge_summaries
from peerlens.plans.storage import exists
from peerlens.session import ship_package
from peerlens.streaming import batch_folder

FULL_EVERY = 20


def _last_full(batch_id: int) -> int:
    """The last batch up to this one that wrote all summaries."""
    return batch_id // FULL_EVERY * FULL_EVERY


def _earlier_summaries(spark: SparkSession, folder: str, batch_id: int) -> DataFrame | None:
    """The newest summary of each learner's day before a batch; None before the first one."""
    if batch_id == 0:
        return None
    recent = spark.read.parquet(folder).where(F.col("batch").between(_last_full(batch_id - 1), batch_id - 1))
    newest = recent.groupBy(*DAY).agg(F.max_by(F.struct("n", "entry", "exit", "last_id"), "batch").alias("s"))
    return newest.select(*DAY, "s.*")


def start_gate_stream(
    gate_events: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Judge streamed badge events; each micro-batch's verdicts go to ``<output>/batch=<id>``.

    Later micro-batches must carry higher ids than earlier ones, as events
    arriving in id order do.  The summaries lie under ``<output>/_days``.
    """
    ship_package(gate_events.sparkSession)
    days = f"{output.rstrip('/')}/_days"

    def judge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = _earlier_summaries(spark, days, batch_id)
        verdicts = admit_gate_events(batch.select("id", *DAY, "time_s", "state"), earlier=earlier)
        verdicts.write.mode("overwrite").parquet(batch_folder(output, batch_id))
        judged = spark.read.schema(verdicts.schema).parquet(batch_folder(output, batch_id))
        # A rejected row counts by its id alone, which tells its copies in a later batch.
        seen = judged.where("date is not null").groupBy(*DAY).agg(F.max("id").alias("last_id"))
        seen = seen.selectExpr(*DAY, "0L as n", "int(null) as entry", "int(null) as exit", "last_id")
        now = day_summaries(judged.where("accepted")).unionByName(seen)
        if earlier is not None:
            before = earlier if batch_id == _last_full(batch_id) else earlier.join(seen.select(*DAY), DAY, "left_semi")
            now = now.unionByName(before)
        merge_summaries(now).write.mode("overwrite").parquet(batch_folder(days, batch_id))

    writer = gate_events.writeStream.outputMode("append").foreachBatch(judge).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def streamed_verdicts(spark: SparkSession, output: str) -> DataFrame:
    """All verdicts published so far, one row per id. Columns: id, accepted."""
    if not exists(spark, output):
        return spark.createDataFrame([], "id long, accepted boolean")
    published = spark.read.parquet(output)
    # Copies of a row share its micro-batch; the first occurrence holds the verdict.
    first = published.groupBy("id").agg(F.max(F.struct((-F.col("batch")).alias("b"), F.col("accepted"))).alias("v"))
    return first.select("id", F.col("v.accepted").alias("accepted"))

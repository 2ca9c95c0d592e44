"""Running counts of scan attempts per outcome, for monitoring the scanner.

A streaming plan: decode each arriving attempt, drop exact repeats
(streaming de-duplication keyed by the attempt identity, kept in the state
store), and count per (outcome, image) in update mode. Each micro-batch writes
the pairs whose counts it changed to a folder of its own; per-outcome figures are
one aggregate over each pair's latest counts. State is sharded by key across the
cluster, and the checkpoint lets a stopped query resume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscan.operators.ingest import outcome
from fleetscan.session import new_run_dir
from fleetscan.sources import schemas
from fleetscan.sources.reports import ATTEMPT_KEY, decode_reports

_KEY = ["outcome", "image_name"]
_COUNTS = "outcome string, image_name string, attempts long, first_attempt timestamp_ntz, last_attempt timestamp_ntz"


def outcome_counts(attempts: DataFrame) -> DataFrame:
    """Per (outcome, image): distinct attempts and first/last attempt time."""
    staged = (decode_reports(attempts).dropDuplicates(list(ATTEMPT_KEY))
              .withColumn("outcome", outcome()))
    return staged.groupBy(*_KEY).agg(F.count(F.lit(1)).alias("attempts"),
                                      F.min("attempted_at").alias("first_attempt"),
                                      F.max("attempted_at").alias("last_attempt"))


def per_outcome(per_image: DataFrame) -> DataFrame:
    return per_image.groupBy("outcome").agg(
        F.sum("attempts").cast("bigint").alias("attempts"),
        F.count_distinct("image_name").alias("images"),
        F.min("first_attempt").alias("first_attempt"),
        F.max("last_attempt").alias("last_attempt"))


def run_outcome_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Count the attempts of every file available, writing the changed (outcome, image) pairs of each batch."""
    def write_changes(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    # Without any attempts there is still a table.
    spark.createDataFrame([], _COUNTS).write.mode("ignore").parquet(f"{out_dir}/batch=-1")
    reader = spark.readStream.schema(schemas.ATTEMPTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (outcome_counts(reader.parquet(source)).writeStream
             .outputMode("update")
             .foreachBatch(write_changes)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def current_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per outcome: attempts, images, first and last attempt, from each pair's latest counts."""
    written = spark.read.schema(f"{_COUNTS}, batch long").parquet(out_dir)
    latest = written.groupBy(*_KEY).agg(F.max_by(F.struct("attempts", "first_attempt", "last_attempt"), "batch").alias("c"))
    return per_outcome(latest.select(*_KEY, "c.*"))


def attempt_outcome_stream(spark: SparkSession, warehouse_dir: str, out_dir: str | None = None,
                           source: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Stream the folder's attempt files and return the per-outcome counts."""
    out = out_dir.rstrip("/") if out_dir else new_run_dir(spark, "attempt-outcomes")
    run_outcome_stream(spark, source or f"{warehouse_dir}/attempts*.parquet", f"{out}/counts",
                       checkpoint or f"{out}/checkpoint")
    return current_outcomes(spark, f"{out}/counts")

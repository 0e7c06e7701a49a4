"""Ingest staged log lines continuously, exactly once, into a satellite.

The stage is read as a file stream with its declared schema.  Each
micro-batch is validated; rejected rows go to a quarantine table and new
valid lines are appended to the satellite.  Every batch first records the
lines it will append under its batch id, then appends those of them not yet
in the satellite -- so replaying a batch after a crash appends nothing twice
and loses nothing, and the checkpoint keeps the stream's progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from temporal_marts.operators import ingest
from temporal_marts.sources import gamelogs, sinks
from temporal_marts.sources.layouts import conform, struct_type

STAGE_COLUMNS = [n for n, _ in gamelogs.STAGE]
KEYS = ["log_file_name", "log_file_row_id"]


def stage_stream(spark: SparkSession, stage_dir: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Staged lines under ``stage_dir`` as a stream, in file arrival order."""
    reader = spark.readStream.schema(struct_type(gamelogs.STAGE)).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stage_dir)


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, satellite_path: str, work_dir: str) -> None:
    """Validate one micro-batch and append its new lines to the satellite, idempotently."""
    parsed = ingest.parse_staged(batch).cache()
    try:
        quarantine = ingest.rejected_lines(parsed, STAGE_COLUMNS).withColumn("batch_id", F.lit(int(batch_id)))
        sinks.replace_partitions(spark, quarantine, f"{work_dir}/quarantine", "batch_id")
        record = f"{work_dir}/appended/batch_id={int(batch_id)}"
        if not sinks.path_exists(spark, f"{record}/_SUCCESS"):
            satellite = sinks.read_stored(spark, satellite_path, gamelogs.SATELLITE)
            fresh = conform(ingest.new_satellite_rows(parsed, ingest.existing_keys(satellite, batch)), gamelogs.SATELLITE)
            fresh.write.mode("overwrite").parquet(record)
        planned = sinks.read_stored(spark, record, gamelogs.SATELLITE)
        satellite = sinks.read_stored(spark, satellite_path, gamelogs.SATELLITE).select(*KEYS)
        planned.join(satellite, on=KEYS, how="left_anti").write.mode("append").parquet(satellite_path)
    finally:
        parsed.unpersist()


def run_ingest_stream(
    spark: SparkSession,
    stage: DataFrame,
    satellite_path: str,
    work_dir: str,
    checkpoint: str | None = None,
    available_now: bool = True,
):
    """Start the ingest stream; with ``available_now`` it stops once the stage is consumed."""
    checkpoint = checkpoint or f"{work_dir}/checkpoint"
    writer = (
        stage.writeStream.foreachBatch(lambda df, batch_id: ingest_batch(spark, df, batch_id, satellite_path, work_dir))
        .option("checkpointLocation", checkpoint)
        .queryName(f"ingest_{abs(hash(work_dir)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def appended_lines(spark: SparkSession, work_dir: str) -> DataFrame:
    """Every line the stream appended, over all batches."""
    return sinks.read_stored(spark, f"{work_dir}/appended", gamelogs.SATELLITE)


def stream_ingest_staged_logs(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    stage_glob: str = "log_stage.parquet",
    max_files_per_trigger: int | None = None,
    stage_dir: str | None = None,
) -> DataFrame:
    """Stream the stage into a working copy of the first satellite; return the appended lines.

    The stage is ``log_stage.parquet`` in ``tables_dir`` unless ``stage_dir``
    names a folder of staged files.  Re-running with the same ``work_dir``
    resumes from the checkpoint and ingests only new files.
    """
    work_dir = work_dir or sinks.new_run_dir(spark, "ingest_stream")
    satellite = f"{work_dir}/game_logs"
    if not sinks.path_exists(spark, satellite):
        sinks.copy_table(gamelogs.read(spark, tables_dir, "game_logs"), satellite)
    stage_dir, file_glob = (stage_dir, "*.parquet") if stage_dir else (gamelogs.stream_path(tables_dir, stage_glob), "*")
    stage = stage_stream(spark, stage_dir, file_glob, max_files_per_trigger)
    query = run_ingest_stream(spark, stage, satellite, work_dir)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return appended_lines(spark, work_dir)

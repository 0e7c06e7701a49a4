"""Runnable jobs over a folder of tables.

Every public function here takes ``(spark, tables_dir)`` -- the folder that
holds ``game_logs.parquet``, ``game_logs_copy.parquet``, ``log_stage.parquet``,
``pit_snapshots.parquet`` and ``snopit_snapshots.parquet`` -- plus keyword
parameters with the defaults of the standard reports, and returns a
DataFrame.  Jobs that write take their working storage from the session
(see :mod:`temporal_marts.sources.sinks`) and never write into
``tables_dir``.
"""

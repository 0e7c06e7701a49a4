"""The game-client log tables: column roles, payload and table layouts.

Two loaders write the same log lines into two satellites, ``game_logs`` and
``game_logs_copy``.  The business key is the log file name, the row id the
line number, and the load time the instant the line was loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from temporal_marts.functions.keys import SourceSpec
from temporal_marts.sources import layouts

LOGS = SourceSpec(key="log_file_name", load_ts="load_ltz", row_id="log_file_row_id")

# Payload columns of a log line, in declared order, with their Spark types.
PAYLOAD = [
    ("datetime_iso8601", "timestamp_ntz"),
    ("user_event", "string"),
    ("user_login", "string"),
    ("ip_address", "string"),
]

# Which satellite supplies which payload column in the information marts.
FIRST_SATELLITE_PAYLOAD = ["log_file_row_id", "datetime_iso8601", "ip_address"]
SECOND_SATELLITE_PAYLOAD = ["user_event", "user_login"]

SATELLITE = layouts.satellite_layout(LOGS, PAYLOAD)
PIT = layouts.pit_layout(LOGS, PAYLOAD)
PIT_NARROW = layouts.pit_layout(LOGS, PAYLOAD, narrow=True)
SNOPIT = layouts.snopit_layout(LOGS, PAYLOAD)
SNOPIT_NARROW = layouts.snopit_layout(LOGS, PAYLOAD, narrow=True)

# The true as-of table: each satellite's latest load second and sequence number.
TRUE_PIT = [
    ("as_of", "date"), ("dv_hashkey_hub_account", "binary"), ("log_file_name", "string"),
    ("s1_load_ltz", "timestamp"), ("s1_sequence", "int"), ("s2_load_ltz", "timestamp"), ("s2_sequence", "int"),
]

# Satellites that store each version's number, and the snapshots pointing into them.
NUMBERED_LINES = [
    ("dv_hashkey_hub_account", "binary"), ("sequence_number", "bigint"), ("load_ltz", "timestamp"),
    ("log_file_row_id", "bigint"), ("datetime_iso8601", "timestamp_ntz"), ("ip_address", "string"),
]
NUMBERED_EVENTS = [
    ("dv_hashkey_hub_account", "binary"), ("sequence_number", "bigint"), ("load_ltz", "timestamp"),
    ("user_event", "string"), ("user_login", "string"),
]
NUMBERED_SNAPSHOTS = [
    ("dv_hashkey_hub_account", "binary"), ("sequence_number", "bigint"), ("log_file_name", "string"),
    ("load_ltz", "timestamp"), ("snapshotdate", "date"),
]

STAGE = [
    ("stage_file", "string"),
    ("file_row_number", "bigint"),
    ("staged_at", "timestamp"),
    ("raw_line", "string"),
]

TABLE_LAYOUTS = {
    "game_logs": SATELLITE,
    "game_logs_copy": SATELLITE,
    "log_stage": STAGE,
    "pit_snapshots": PIT,
    "snopit_snapshots": SNOPIT,
    "numbered_lines": NUMBERED_LINES,
    "numbered_events": NUMBERED_EVENTS,
    "numbered_snapshots": NUMBERED_SNAPSHOTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, pattern: str) -> str:
    """Where a file stream finds the tables in ``tables_dir`` that ``pattern`` names.

    A table is one Parquet file or a folder of them.  A stream takes a plain
    path for a folder only, so the name is given as a path pattern.
    """
    return f"{tables_dir.rstrip('/')}/{{{pattern}}}"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the log tables with its declared schema (no inference)."""
    return spark.read.schema(layouts.struct_type(TABLE_LAYOUTS[name])).parquet(table_path(tables_dir, name))


def satellites(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read(spark, tables_dir, "game_logs"), read(spark, tables_dir, "game_logs_copy")

"""Jobs that write stored tables: loads, refreshes, backfills, retention, layout.

Each job takes the folder of source tables and, optionally, the path of the
stored table it maintains.  Without a target path, the job first copies the
stored table from the source folder into a fresh folder of the session's
working storage and maintains that copy, so the source folder stays
read-only.  Jobs return the stored table as read back after the write.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from temporal_marts.functions.dates import calendar, date_range
from temporal_marts.functions.keys import as_date, loaded_by, utc_date
from temporal_marts.operators import checks, hub, snapshots
from temporal_marts.operators.as_of import as_of_pit, refresh_day
from temporal_marts.plans.common import (
    CALENDAR_DAYS,
    CALENDAR_START,
    SPAN_END,
    SPAN_START,
    default_calendar,
    log,
    log_satellites,
    report_dates_outside,
    spread_thin_input,
)
from temporal_marts.sources import gamelogs, sinks
from temporal_marts.sources.layouts import require_layout, struct_type

SPEC = gamelogs.LOGS
DATE = SPEC.snapshot_date
# A source line: the columns thin inputs are spread on before a full copy.
LINE = [SPEC.key, SPEC.row_id, SPEC.load_ts]


def _working_copy(spark: SparkSession, tables_dir: str, name: str, label: str, partition_col: str = DATE) -> str:
    """Copy a stored table into a fresh working folder, partitioned by date."""
    path = f"{sinks.new_run_dir(spark, label)}/{name}"
    stored = spread_thin_input(spark, gamelogs.read(spark, tables_dir, name), LINE)
    sinks.copy_table(stored, path, partition_by=partition_col)
    return path


def _no_null_sequence(df: DataFrame) -> DataFrame:
    """Fail the write itself if any sequence number is NULL (no extra pass)."""
    seq = F.col(SPEC.sequence)
    guarded = F.when(seq.isNull(), F.raise_error(F.lit("refusing to write a NULL sequence number"))).otherwise(seq)
    return df.withColumn(SPEC.sequence, guarded.cast("int"))


def _earliest_load_date(src: DataFrame):
    """UTC date of the earliest load, or None for a table without load times."""
    row = src.agg(F.min(SPEC.load_ts).alias("m")).select(utc_date("m").alias("d")).first()
    return row.d


def declare_columns(spark: SparkSession, target: str, layout, day: _dt.date) -> None:
    """Add an empty file with the declared columns to the partition of ``day``, so a table without rows keeps its types."""
    columns = struct_type([(name, kind) for name, kind in layout if name != DATE])
    spark.createDataFrame([], columns).write.mode("append").parquet(f"{target}/{DATE}={day}")


def load_snapshot(
    spark: SparkSession, src: DataFrame, target: str, snapshot_date, kind: str = "pit"
) -> DataFrame:
    """Replace one date of a stored PIT or SNOPIT table with a full copy of ``src``.

    A missing table is created.  The stored table's declared column types are
    checked first; a second run for the same date leaves the table unchanged.
    Without a date, today's is used.
    """
    day = as_date(snapshot_date)
    layout = gamelogs.PIT if kind == "pit" else gamelogs.SNOPIT
    if not sinks.path_exists(spark, target):
        declare_columns(spark, target, layout, day)
    require_layout(spark.read.parquet(target), layout, f"stored {kind} table at {target}")
    src = spread_thin_input(spark, src, LINE)
    if kind == "pit":
        rows = snapshots.pit_snapshot(src, SPEC, day, gamelogs.PAYLOAD)
    else:
        rows = _no_null_sequence(snapshots.snopit_snapshot(src, SPEC, day, gamelogs.PAYLOAD))
    clear = [day] if src.isEmpty() else []
    sinks.replace_partitions(spark, rows, target, DATE, clear_values=clear)
    if clear:
        declare_columns(spark, target, layout, day)
    return sinks.read_stored(spark, target, layout)


def load_pit_snapshot(spark: SparkSession, tables_dir: str, snapshot_date=_dt.date(2024, 3, 31), target: str | None = None) -> DataFrame:
    """Load the day's full-copy PIT snapshot, replacing what that date held."""
    target = target or _working_copy(spark, tables_dir, "pit_snapshots", "load_pit")
    return load_snapshot(spark, gamelogs.read(spark, tables_dir, "game_logs"), target, snapshot_date, "pit")


def load_snopit_snapshot(spark: SparkSession, tables_dir: str, snapshot_date=_dt.date(2024, 3, 31), target: str | None = None) -> DataFrame:
    """Load the day's full-copy SNOPIT snapshot, replacing what that date held."""
    target = target or _working_copy(spark, tables_dir, "snopit_snapshots", "load_snopit")
    return load_snapshot(spark, gamelogs.read(spark, tables_dir, "game_logs"), target, snapshot_date, "snopit")


def first_snapshot_load(
    spark: SparkSession, tables_dir: str, snapshot_date=_dt.date(2024, 3, 31), target_dir: str | None = None
) -> DataFrame:
    """Set up the PIT and SNOPIT tables of a new store with the day's snapshots; report what each holds."""
    target_dir = target_dir or sinks.new_run_dir(spark, "first_load")
    day = as_date(snapshot_date)
    logs = gamelogs.read(spark, tables_dir, "game_logs")
    report = None
    for kind, name in (("pit", "pit_gamelogs_daily"), ("snopit", "snopit_gamelogs_daily")):
        stored = load_snapshot(spark, logs, f"{target_dir}/{name}", day, kind)
        sequence = F.col(SPEC.sequence) if kind == "snopit" else F.lit(None).cast("int")
        held = stored.agg(
            F.count("*").alias("record_count"),
            F.count_distinct(SPEC.hash_key).alias("distinct_entities"),
            F.min(DATE).alias("snapshot_date"),
            F.min(sequence).alias("min_sequence"),
            F.max(sequence).alias("max_sequence"),
        ).select(F.lit(name).alias("table_name"), "*")
        report = held if report is None else report.unionByName(held)
    return report


def _stored_pointers(spark: SparkSession, src: DataFrame, day: _dt.date, kind: str) -> DataFrame:
    """The pointers loaded by ``day``, kept in working storage with each file in version order."""
    pointers = snapshots.loaded_pointers(src, SPEC, day, kind)
    order = [SPEC.key, SPEC.load_ts, SPEC.row_id]
    path = f"{sinks.new_run_dir(spark, 'pointers')}/{kind}"
    sinks.copy_table(pointers.repartitionByRange(*order), path, sort_within=order)
    return spark.read.schema(pointers.schema).parquet(path)


def backfill_range(
    spark: SparkSession,
    src: DataFrame,
    target: str,
    start,
    end,
    kind: str = "pit",
    grain: str = "day",
    chunk_days: int = 7,
    layout=None,
) -> DataFrame:
    """Rebuild every grain date in ``[start, end]`` as if loaded at that day's end.

    The pointers of all rows loaded by ``end`` are first stored in version
    order, numbered once for a SNOPIT table.  Each date is then a filtered copy
    of them, written without a shuffle or a sort; ordered rows also keep the
    stored dates small.

    Dates are written in chunks of ``chunk_days``; each finished chunk is
    recorded in a progress log keyed by the job's parameters, so a restart
    after a stop skips finished chunks and redoes at most the one in flight
    (a partition replacement, hence safe to repeat).  Dates whose rebuild is
    empty -- before the first load -- are cleared, so no old row survives.
    """
    first, last = as_date(start), as_date(end)
    payload = gamelogs.PAYLOAD if layout is None else ()
    days = date_range(first, last)
    if grain == "week":
        days = [d for d in days if d.isoweekday() == 7]
    elif grain == "month":
        days = [d for d in days if (d + _dt.timedelta(days=1)).day == 1]
    earliest = _earliest_load_date(src)
    progress = sinks.ProgressLog(spark, f"{target}|{kind}|{grain}|{first}|{last}|{chunk_days}")
    done = progress.done()
    pointers = None
    for i in range(0, len(days), chunk_days):
        chunk = days[i : i + chunk_days]
        name = f"{chunk[0]}..{chunk[-1]}"
        if name in done:
            continue
        if pointers is None:
            pointers = _stored_pointers(spark, src, last, kind)
        for day in chunk:
            rows = snapshots.snapshot_from_pointers(pointers, SPEC, day, payload, kind)
            if kind == "snopit":
                rows = _no_null_sequence(rows)
            empty = [day] if earliest is None or day < earliest else []
            sinks.replace_partitions(spark, rows, target, DATE, clear_values=empty)
        progress.record(name)
        log.info("backfilled %s %s", kind, name)
    progress.finish()
    stored_layout = layout or (gamelogs.PIT if kind == "pit" else gamelogs.SNOPIT)
    return sinks.read_stored(spark, target, stored_layout)


def snapshot_refresh(
    spark: SparkSession, tables_dir: str, start=_dt.date(2024, 3, 1), end=_dt.date(2024, 3, 31), target: str | None = None
) -> DataFrame:
    """Rebuild a range of stored PIT dates as end-of-day full-copy loads."""
    target = target or _working_copy(spark, tables_dir, "pit_snapshots", "pit_refresh")
    require_layout(spark.read.parquet(target), gamelogs.PIT, f"stored PIT table at {target}")
    return backfill_range(spark, gamelogs.read(spark, tables_dir, "game_logs"), target, start, end, "pit")


def load_day_digests(src: DataFrame, start, end) -> dict[_dt.date, tuple[int, int]]:
    """Per UTC load day up to ``end``: the rows loaded then and a digest of their pointers.

    Days before ``start`` count as ``start``, where their rows first appear.
    One entry a day, from one scan of the pointer columns.
    """
    day = F.greatest(utc_date(SPEC.load_ts), F.lit(as_date(start)))
    digest = F.sum(F.pmod(F.xxhash64(*LINE), F.lit(2**31)))
    loaded = src.where(F.col(SPEC.load_ts).isNotNull() & loaded_by(SPEC.load_ts, as_date(end)))
    return {r.day: (r.n, r.digest) for r in loaded.groupBy(day.alias("day")).agg(F.count("*").alias("n"), digest.alias("digest")).collect()}


def snapshot_catch_up(
    spark: SparkSession, tables_dir: str, start=_dt.date(2024, 3, 1), end=_dt.date(2024, 3, 31), target: str | None = None
) -> DataFrame:
    """Bring stored daily PIT snapshots up to date after late rows; write only the dates that changed.

    A row stands in every snapshot from its load day on.  The table keeps what
    each load day held at the last run, beside it in ``<target>_load_days``;
    the first day that differs now is the first date to rebuild.  Without that
    record, as on the first run, the whole range is rebuilt.
    """
    target = target or _working_copy(spark, tables_dir, "pit_snapshots", "pit_catch_up")
    src = gamelogs.read(spark, tables_dir, "game_logs")
    record = f"{target}_load_days"
    now, before = load_day_digests(src, start, end), {}
    span = (as_date(start), as_date(end))
    if sinks.path_exists(spark, f"{record}/_SUCCESS"):
        rows = spark.read.parquet(record).collect()
        before = {r.day: (r.n, r.digest) for r in rows if (r.first, r.last) == span}
    changed = min((day for day in now.keys() | before.keys() if now.get(day) != before.get(day)), default=None)
    if not before:
        changed = span[0]
    if changed is not None:
        backfill_range(spark, src, target, changed, end, "pit")
        log.info("rebuilt snapshots from %s on", changed)
        rows = [(*span, day, *held) for day, held in now.items()]
        spark.createDataFrame(rows, "first date, last date, day date, n long, digest long").coalesce(1).write.mode("overwrite").parquet(record)
    return sinks.read_stored(spark, target, gamelogs.PIT)


def backfill_snopit_range(
    spark: SparkSession, tables_dir: str, start=_dt.date(2024, 3, 1), end=_dt.date(2024, 3, 31), target: str | None = None
) -> DataFrame:
    """Rebuild a range of stored SNOPIT dates as end-of-day numbered loads."""
    target = target or _working_copy(spark, tables_dir, "snopit_snapshots", "snopit_refresh")
    require_layout(spark.read.parquet(target), gamelogs.SNOPIT, f"stored SNOPIT table at {target}")
    return backfill_range(spark, gamelogs.read(spark, tables_dir, "game_logs"), target, start, end, "snopit")


WEEKLY_LAYOUT = [
    ("dv_hashkey_hub_account", "binary"), ("log_file_name", "string"), ("log_file_row_id", "bigint"),
    ("load_ltz", "timestamp"), ("snapshotdate", "date"),
]


def snapshot_backfill_weekly(
    spark: SparkSession, tables_dir: str, start=SPAN_START, end=_dt.date(2024, 3, 31), target: str | None = None
) -> DataFrame:
    """Week-end (Sunday) PIT snapshots over a span, written partitioned by date."""
    target = target or f"{sinks.new_run_dir(spark, 'pit_weekly_backfill')}/pit_weekly"
    src = gamelogs.read(spark, tables_dir, "game_logs")
    return backfill_range(spark, src, target, start, end, "pit", grain="week", layout=WEEKLY_LAYOUT)


def apply_retention(
    spark: SparkSession, target: str, today, keep_days: int = 7, keep_grains=("month",), cal: DataFrame | None = None
) -> DataFrame:
    """Remove stored dates the retention policy drops; return what remains.

    Kept: the last ``keep_days`` days up to ``today`` and older dates that end
    a kept grain within the calendar.  Dropped partitions, the NULL date
    included, are emptied with ``INSERT OVERWRITE``; a rerun removes nothing
    more.
    """
    cal = cal if cal is not None else default_calendar(spark)
    stored = sinks.read_stored(spark, target, gamelogs.PIT)
    present = sinks.stored_dates(spark, target, DATE)
    kept_dates = {
        r[DATE]
        for r in snapshots.retain(
            spark.createDataFrame([(d,) for d in present if d is not None], f"{DATE} date"),
            cal, today, keep_days, tuple(keep_grains),
        ).collect()
    }
    dropped = [d for d in present if d is None or d not in kept_dates]
    if dropped:
        sinks.clear_partitions(spark, stored, target, DATE, dropped)
    log.info("retention dropped %d stored dates", len(dropped))
    return sinks.read_stored(spark, target, gamelogs.PIT)


def snapshot_retention(
    spark: SparkSession, tables_dir: str, today=_dt.date(2024, 3, 31), keep_days: int = 7, target: str | None = None
) -> DataFrame:
    """Keep the last week of PIT snapshots and older month ends; drop the rest."""
    target = target or _working_copy(spark, tables_dir, "pit_snapshots", "pit_retention")
    return apply_retention(spark, target, today, keep_days)


def retention_weekly(
    spark: SparkSession, tables_dir: str, today=_dt.date(2024, 3, 31), keep_days: int = 7, target: str | None = None
) -> DataFrame:
    """Keep the last week of PIT snapshots and older week ends; drop the rest."""
    target = target or _working_copy(spark, tables_dir, "pit_snapshots", "pit_retention")
    return apply_retention(spark, target, today, keep_days, keep_grains=("week",))


def snapshot_layout(
    spark: SparkSession, tables_dir: str, target: str | None = None, row_group_bytes: int = 32 << 20
) -> DataFrame:
    """Rewrite the stored PIT table partitioned by date, ordered by hash key and load time.

    Range partitioning on date, hash key, load time and row id spreads a large
    date, and a large key within it, over many writer tasks, while each file
    stays a contiguous range.  One
    partition per date (NULL dates in their own) lets a one-date read prune
    to its folder.

    Files are cut into row groups of ``row_group_bytes``.  Each has its range of
    hash keys and a bloom filter on them, so that the history of one entity
    reads few row groups of a table of many dates.
    """
    target = target or f"{sinks.new_run_dir(spark, 'pit_layout')}/pit_snapshots"
    pit = gamelogs.read(spark, tables_dir, "pit_snapshots")
    (
        pit.repartitionByRange(DATE, SPEC.hash_key, SPEC.load_ts, SPEC.row_id)
        .sortWithinPartitions(DATE, SPEC.hash_key, SPEC.load_ts)
        .write.mode("errorifexists")
        .option("parquet.block.size", row_group_bytes)
        .option(f"parquet.bloom.filter.enabled#{SPEC.hash_key}", "true")
        .option("parquet.bloom.filter.adaptive.enabled", "true")
        .partitionBy(DATE)
        .parquet(target)
    )
    return sinks.read_stored(spark, target, gamelogs.PIT)


CUTS = [
    ("pit_weekly", "pit_snapshots", "week"),
    ("pit_monthly", "pit_snapshots", "month"),
    ("pit_current", "pit_snapshots", "current"),
    ("snopit_weekly", "snopit_snapshots", "week"),
    ("snopit_monthly", "snopit_snapshots", "month"),
    ("snopit_current", "snopit_snapshots", "current"),
]


def refresh_grain_tables(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Rebuild the six cut tables and report each one's rows per snapshot date.

    Each cut replaces its earlier table; the report is read back from the
    written tables, so it counts exactly what was stored.
    """
    target_dir = target_dir or sinks.new_run_dir(spark, "grain_tables")
    cal = default_calendar(spark)
    report = None
    for name, table, grain in CUTS:
        snap = gamelogs.read(spark, tables_dir, table)
        cut = snapshots.current_snapshot(snap) if grain == "current" else snapshots.at_grain(snap, cal, grain)
        path = f"{target_dir}/{name}"
        cut.write.mode("overwrite").partitionBy(DATE).parquet(path)
        layout = gamelogs.PIT if table == "pit_snapshots" else gamelogs.SNOPIT
        counts = (
            sinks.read_stored(spark, path, layout)
            .groupBy(DATE)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("cut"), DATE, "row_count")
        )
        report = counts if report is None else report.unionByName(counts)
    return report


def refresh_audit(
    spark: SparkSession,
    tables_dir: str,
    refreshed_at=_dt.datetime(2024, 4, 1, 6, 0, 0, tzinfo=_dt.timezone.utc),
    audit_table: str | None = None,
) -> DataFrame:
    """Append per-date rows, entities and latest load time of the PIT table to an audit table.

    Returns the rows of this run only, whatever the table held before.
    """
    audit_table = audit_table or f"{sinks.new_run_dir(spark, 'refresh_audit')}/audit"
    stamp = checks.instant_literal(refreshed_at)
    rows = checks.refresh_audit(gamelogs.read(spark, tables_dir, "pit_snapshots"), SPEC, "pit_snapshots", stamp)
    rows.write.mode("append").parquet(audit_table)
    return rows


def build_calendar_table(
    spark: SparkSession, tables_dir: str, start=CALENDAR_START, days: int = CALENDAR_DAYS, target: str | None = None
) -> DataFrame:
    """Write the calendar table (replacing any earlier one), check it and profile it.

    The write fails if any of the ten declared-not-null columns holds a NULL;
    the profile and the stored snapshot dates the calendar lacks are logged.
    """
    target = target or f"{sinks.new_run_dir(spark, 'calendar')}/as_of_date"
    cal = calendar(spark, start, days)
    required = [c for c in cal.columns if c not in ("month_name", "day_name")]
    any_null = None
    for c in required:
        cond = F.col(c).isNull()
        any_null = cond if any_null is None else any_null | cond
    guarded = cal.withColumn(
        "as_of", F.when(any_null, F.raise_error(F.lit("NULL in a not-null calendar column"))).otherwise(F.col("as_of")).cast("date")
    )
    guarded.write.mode("overwrite").parquet(target)
    stored = spark.read.parquet(target)
    profile = checks.calendar_profile(stored).first()
    log.info("calendar profile: %s", profile.asDict())
    report_dates_outside(spark, tables_dir, stored)
    return stored


def hub_account_load(spark: SparkSession, tables_dir: str, hub_table: str | None = None) -> DataFrame:
    """Insert each log file name not yet in the hub, with its first load and source."""
    hub_table = hub_table or f"{sinks.new_run_dir(spark, 'hub_account')}/hub_account"
    a, b = gamelogs.satellites(spark, tables_dir)
    rows = hub.hub_rows([("game_logs", a), ("game_logs_copy", b)], SPEC)
    try:
        existing = spark.read.parquet(hub_table).select(SPEC.key)
        rows = rows.join(existing, on=SPEC.key, how="left_anti")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
    rows.write.mode("append").parquet(hub_table)
    return spark.read.parquet(hub_table)


def refresh_as_of_table(spark: SparkSession, tables_dir: str, target: str, day, start=SPAN_START) -> DataFrame:
    """Add (or replace) one day of a stored true PIT table from the day before.

    Only the previous day's stored rows and the satellites' loads of ``day``
    are read.  A table that lacks the previous day is first built from
    ``start`` to that day in one pass.
    """
    d = as_date(day)
    prev_day = d - _dt.timedelta(days=1)
    sats = log_satellites(spark, tables_dir)
    try:
        present = set(sinks.stored_dates(spark, target, "as_of"))
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        present = set()
    if prev_day not in present and prev_day >= as_date(start):
        sinks.replace_partitions(spark, as_of_pit(sats, start, prev_day), target, "as_of", spread_by=["log_file_name"])
    if sinks.path_exists(spark, target):
        previous = sinks.read_stored(spark, target, gamelogs.TRUE_PIT).where(F.col("as_of") == F.lit(prev_day))
    else:  # the first day of a new table
        previous = spark.createDataFrame([], struct_type(gamelogs.TRUE_PIT))
    rows = refresh_day(previous, sats, d)
    staged = f"{sinks.new_run_dir(spark, 'as_of_day')}/rows"
    rows.write.mode("errorifexists").parquet(staged)  # cut lineage: the target is read above
    sinks.replace_partitions(spark, spark.read.parquet(staged), target, "as_of", spread_by=["log_file_name"])
    return sinks.read_stored(spark, target, gamelogs.TRUE_PIT).where(F.col("as_of") == F.lit(d))


def pit_as_of_backfill(
    spark: SparkSession,
    tables_dir: str,
    start=SPAN_START,
    end=SPAN_END,
    target: str | None = None,
    chunk_days: int = 14,
) -> DataFrame:
    """Build and store the true PIT table over ``[start, end]``, partitioned by date.

    Dates are built in chunks of ``chunk_days``.  A chunk is the as-of table of
    its own dates (rows loaded earlier count from its first date), so chunks
    need nothing from each other.  Each is written as a partition replacement
    and then recorded in a progress log, so a restart skips finished chunks
    and redoes at most the one in flight.  Dates before the first load have
    no rows and are cleared.
    """
    target = target or f"{sinks.new_run_dir(spark, 'pit_as_of_backfill')}/pit_as_of"
    first, last = as_date(start), as_date(end)
    sats = log_satellites(spark, tables_dir)
    firsts = None
    for df, spec, _ in sats:
        one = df.where(F.col(spec.key).isNotNull()).select(F.min(spec.load_ts).alias("m"))
        firsts = one if firsts is None else firsts.unionByName(one)
    earliest = firsts.agg(F.min("m").alias("m")).select(utc_date("m").alias("d")).first().d
    progress = sinks.ProgressLog(spark, f"{target}|as_of|{first}|{last}|{chunk_days}")
    done = progress.done()
    day = first
    while day <= last:
        stop = min(day + _dt.timedelta(days=chunk_days - 1), last)
        name = f"{day}..{stop}"
        if name not in done:
            rows = as_of_pit(sats, day, stop)
            empty = [d for d in date_range(day, stop) if earliest is None or d < earliest]
            sinks.replace_partitions(spark, rows, target, "as_of", clear_values=empty, spread_by=[SPEC.key])
            progress.record(name)
            log.info("built true PIT dates %s", name)
        day = stop + _dt.timedelta(days=1)
    progress.finish()
    return sinks.read_stored(spark, target, gamelogs.TRUE_PIT)


def pit_as_of_daily_refresh(
    spark: SparkSession, tables_dir: str, day=_dt.date(2024, 3, 31), target: str | None = None
) -> DataFrame:
    """Refresh the stored true PIT table by one day; returns that day's rows."""
    target = target or f"{sinks.new_run_dir(spark, 'pit_as_of')}/pit_as_of"
    return refresh_as_of_table(spark, tables_dir, target, day)

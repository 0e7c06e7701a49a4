"""Compare a Spark result with a DuckDB result as multisets of normalised rows.

Values are normalised on each engine before collecting: instants to epoch
microseconds, wall-clock timestamps to text, binary to lower-case hex,
dates to ISO text.  That keeps the comparison independent of time zones and
of how each client library maps types.
"""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("game_logs", "game_logs_copy", "log_stage", "pit_snapshots", "snopit_snapshots",
          "numbered_lines", "numbered_events", "numbered_snapshots", "documents", "benchmark")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, T.TimestampNTZType):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        elif isinstance(f.dataType, T.BinaryType):
            c = F.lower(F.hex(c))
        elif isinstance(f.dataType, T.DateType):
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return [tuple(_py(v) for v in r) for r in df.select(*cols).collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    names, types = rel.columns, [str(t) for t in rel.types]
    exprs = []
    for n, t in zip(names, types):
        q = f'"{n}"'
        if t == "TIMESTAMP WITH TIME ZONE":
            exprs.append(f"epoch_us({q})")
        elif t.startswith("TIMESTAMP"):
            exprs.append(f"strftime({q}, '%Y-%m-%d %H:%M:%S.%f')")
        elif t == "BLOB":
            exprs.append(f"lower(hex({q}))")
        elif t == "DATE":
            exprs.append(f"CAST({q} AS VARCHAR)")
        else:
            exprs.append(q)
    inner = sql.strip().rstrip(";")
    rows = con.sql(f"SELECT {', '.join(exprs)} FROM ({inner}) AS _q").fetchall()
    return list(names), [tuple(_py(v) for v in r) for r in rows]


def _py(v):
    if isinstance(v, Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, bool):
        return v
    return v


def _key(row: tuple):
    return tuple((v is None, str(v)) for v in row)


def assert_same(
    df: DataFrame,
    con: duckdb.DuckDBPyConnection,
    sql: str,
    order_by: list[str] | None = None,
    columns: list[str] | None = None,
) -> None:
    """Equal column names and equal multisets of rows.

    With ``order_by``, the sequence of those columns must also match row by
    row (rows tied on them may come in any order).  With ``columns``, only
    that projection is compared, for reports whose other columns may
    legitimately differ between tied rows.
    """
    names, expected = duck_rows(con, sql)
    assert [n.lower() for n in df.columns] == [n.lower() for n in names], (df.columns, names)
    actual = spark_rows(df)
    if order_by:
        idx = [names.index(c) for c in order_by]
        a_keys = [tuple(r[i] for i in idx) for r in actual]
        e_keys = [tuple(r[i] for i in idx) for r in expected]
        assert a_keys == e_keys, "row order differs on " + ", ".join(order_by)
    if columns:
        idx = [names.index(c) for c in columns]
        actual = [tuple(r[i] for i in idx) for r in actual]
        expected = [tuple(r[i] for i in idx) for r in expected]
    actual, expected = sorted(actual, key=_key), sorted(expected, key=_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert a == e, f"row {i}: {a} != {e}"

"""Declared layouts of satellites and snapshot tables.

A layout is an ordered list of ``(column, spark type name)`` pairs.  Type
names use Spark's own spelling (``DataType.simpleString()``), so a declared
layout can be compared with a schema as read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from temporal_marts.functions.keys import SourceSpec

Layout = Sequence[tuple[str, str]]


def struct_type(layout: Layout) -> StructType:
    """A nullable ``StructType`` for a layout."""
    return StructType.fromJson(
        {
            "type": "struct",
            "fields": [
                {"name": n, "type": _parse_datatype_string(t).jsonValue(), "nullable": True, "metadata": {}}
                for n, t in layout
            ],
        }
    )


def satellite_layout(spec: SourceSpec, payload: Layout) -> list[tuple[str, str]]:
    return [(spec.key, "string"), (spec.row_id, "bigint"), (spec.load_ts, "timestamp"), *payload]


def pit_layout(spec: SourceSpec, payload: Layout, narrow: bool = False) -> list[tuple[str, str]]:
    """Wide PIT layout: hash key, key, row id, load time, payload, snapshot date.

    The payload columns are declared but never filled by a load; the marts
    read them from the satellites.  The narrow layout keeps only the hash key,
    key, load time and snapshot date.
    """
    if narrow:
        return [(spec.hash_key, "binary"), (spec.key, "string"), (spec.load_ts, "timestamp"), (spec.snapshot_date, "date")]
    return [
        (spec.hash_key, "binary"), (spec.key, "string"), (spec.row_id, "bigint"),
        (spec.load_ts, "timestamp"), *payload, (spec.snapshot_date, "date"),
    ]


def snopit_layout(spec: SourceSpec, payload: Layout, narrow: bool = False) -> list[tuple[str, str]]:
    """PIT layout with the ``int`` sequence number right after the hash key."""
    pit = pit_layout(spec, payload, narrow)
    return [pit[0], (spec.sequence, "int"), *pit[1:]]


def schema_pairs(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def layout_mismatches(df: DataFrame, layout: Layout) -> list[str]:
    """Human-readable differences between a frame's schema and a layout.

    Names compare without regard to case; types compare by Spark spelling.
    """
    declared = {n.lower(): t for n, t in layout}
    actual = {n.lower(): t for n, t in schema_pairs(df)}
    problems = []
    for name, typ in declared.items():
        if name not in actual:
            problems.append(f"missing column {name} {typ}")
        elif actual[name] != typ:
            problems.append(f"column {name} is {actual[name]}, declared {typ}")
    problems += [f"undeclared column {n} {t}" for n, t in actual.items() if n not in declared]
    return problems


def require_layout(df: DataFrame, layout: Layout, what: str) -> None:
    """Raise before a write when a frame does not match its declared layout."""
    problems = layout_mismatches(df, layout)
    if problems:
        raise ValueError(f"{what} does not match its declared layout: " + "; ".join(problems))


def conform(df: DataFrame, layout: Layout) -> DataFrame:
    """Select a layout's columns in order, casting to the declared types."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in layout])

"""Hub of business keys: each key once, with its hash key and first load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from temporal_marts.functions.keys import SourceSpec, hash_hex, hash_key, link_hash_key, load_second


def hub_keys(src: DataFrame, spec: SourceSpec) -> DataFrame:
    """Distinct non-NULL keys with their binary and hex hash keys."""
    keys = src.where(F.col(spec.key).isNotNull()).select(spec.key).distinct()
    return keys.select(spec.key, hash_key(spec.key).alias(spec.hash_key), hash_hex(spec.key).alias("hash_hex"))


def link_keys(src: DataFrame, spec: SourceSpec, other: str, link_name: str = "dv_hashkey_link") -> DataFrame:
    """Distinct ``(key, other)`` pairs (non-NULL key) with hub and link hash keys.

    A NULL ``other`` is a value of its own, distinct from the empty string.
    """
    pairs = src.where(F.col(spec.key).isNotNull()).select(spec.key, other).distinct()
    return pairs.select(
        spec.key,
        other,
        hash_key(spec.key).alias(spec.hash_key),
        link_hash_key(spec.key, other).alias(link_name),
    )


def hub_rows(sources: Sequence[tuple[str, DataFrame]], spec: SourceSpec, source_col: str = "record_source") -> DataFrame:
    """One row per distinct non-NULL key over all sources.

    ``load_ts`` is the key's earliest load second (NULL if all are NULL) and
    ``record_source`` the first listed source holding a row at that second,
    or holding the key at all when every load time is NULL.  The choice is a
    ``min`` over ``(load second NULLs last, source position)``, combined
    map-side, so a key with many rows costs one partial aggregate per task.
    """
    parts = []
    for i, (name, df) in enumerate(sources):
        parts.append(
            df.where(F.col(spec.key).isNotNull()).select(
                spec.key, load_second(spec.load_ts).alias("_sec"), F.lit(i).alias("_pos"), F.lit(name).alias("_src")
            )
        )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    first = rows.groupBy(spec.key).agg(
        F.min(F.struct(F.col("_sec").isNull().alias("_null"), "_sec", "_pos", "_src")).alias("_first")
    )
    return first.select(
        hash_key(spec.key).alias(spec.hash_key),
        spec.key,
        F.col("_first._sec").alias(spec.load_ts),
        F.col("_first._src").alias(source_col),
    )

"""Validate staged raw log lines and turn new ones into satellite rows.

A staged line is valid when, apart from surrounding white space, it is
exactly one JSON object whose ``datetime_iso8601`` is an ISO-8601 string
(see :mod:`temporal_marts.functions.event_time`).  JSON is parsed with
Spark's built-in variant parser; the line is wrapped in ``[...]`` so that two
concatenated objects fail to parse instead of silently yielding the first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from temporal_marts.functions.event_time import parse_event_time
from temporal_marts.functions.keys import load_second

NOT_JSON = "not_json"
MISSING_EVENT_TIME = "missing_event_time"
BAD_EVENT_TIME = "bad_event_time"

# JSON white space around the text is not part of the line.
_EDGE_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"

STRING_FIELDS = ("user_event", "user_login", "ip_address")


def _field(obj: Column, name: str) -> Column:
    return F.try_variant_get(obj, f"$.{name}", "variant")


def _string_field(obj: Column, name: str) -> Column:
    """The field's text when it is a JSON string; NULL when missing, null or another type."""
    value = _field(obj, name)
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(obj, f"$.{name}", "string"))


def parse_staged(stage: DataFrame, raw_col: str = "raw_line") -> DataFrame:
    """Stage rows plus ``reason`` (NULL when valid) and the parsed fields.

    Reasons, first failing wins: ``not_json`` (not exactly one JSON object),
    ``missing_event_time`` (no ``datetime_iso8601`` string),
    ``bad_event_time`` (wrong form or impossible date/time).
    """
    # Each step names what the next one uses several times, so it is computed once.
    columns = stage.columns
    text = F.regexp_replace(F.col(raw_col), _EDGE_SPACE, "")
    trimmed = stage.select(*columns, text.alias("_text")).select("*", F.sha2("_text", 256).alias("_digest"))
    # The parser ignores what follows the first value, so the line is followed by
    # its own digest: only a line that is one value leaves the digest second.
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col("_text"), F.lit(',"'), F.col("_digest"), F.lit('"]')))
    read = trimmed.select("*", wrapped.alias("_wrapped")).select("*", F.try_variant_get("_wrapped", "$[0]", "variant").alias("_obj"))
    single = F.coalesce(F.try_variant_get("_wrapped", "$[1]", "string") == F.col("_digest"), F.lit(False))
    is_object = F.col("_text").startswith("{") & F.col("_text").endswith("}") & single & F.col("_obj").isNotNull()
    fields = read.select(
        *columns,
        is_object.alias("_is_object"),
        _string_field(F.col("_obj"), "datetime_iso8601").alias("_ts"),
        *[_string_field(F.col("_obj"), f).alias(f) for f in STRING_FIELDS],
    )
    timed = fields.select("*", parse_event_time(F.col("_ts")).alias("datetime_iso8601"))
    reason = (
        F.when(~F.col("_is_object"), F.lit(NOT_JSON))
        .when(F.col("_ts").isNull(), F.lit(MISSING_EVENT_TIME))
        .when(F.col("datetime_iso8601").isNull(), F.lit(BAD_EVENT_TIME))
    )
    # A filter on the result stays above a generator.  It would otherwise move down to
    # the scan, with the whole parsing repeated for each use of a field.
    line = F.struct(reason.alias("reason"), "datetime_iso8601", *STRING_FIELDS)
    return timed.select(*columns, F.inline(F.array(line)))


def rejected_lines(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """Every rejected staged row, as stored, with its reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*columns, "reason")


def new_satellite_rows(
    parsed: DataFrame,
    satellite_keys: DataFrame,
    file_col: str = "stage_file",
    row_col: str = "file_row_number",
    staged_col: str = "staged_at",
) -> DataFrame:
    """Valid staged lines not yet in the satellite, one per ``(file, line)``.

    Each line keeps its earliest valid pick-up (a ``min`` over a struct that
    leads with the stage time, combined map-side).  ``satellite_keys`` holds
    the satellite's ``(log_file_name, log_file_row_id)``; lines already there
    are dropped with an anti join.
    """
    valid = parsed.where(F.col("reason").isNull())
    first = valid.groupBy(F.col(file_col).alias("log_file_name"), F.col(row_col).alias("log_file_row_id")).agg(
        F.min(F.struct(staged_col, "datetime_iso8601", *STRING_FIELDS)).alias("_first")
    )
    fresh = first.join(satellite_keys, on=["log_file_name", "log_file_row_id"], how="left_anti")
    return fresh.select(
        "log_file_name",
        "log_file_row_id",
        load_second(F.col(f"_first.{staged_col}")).alias("load_ltz"),
        F.col("_first.datetime_iso8601").alias("datetime_iso8601"),
        *[F.col(f"_first.{f}").alias(f) for f in STRING_FIELDS],
    )


def existing_keys(satellite: DataFrame, candidates: DataFrame) -> DataFrame:
    """Satellite keys that also occur among staged candidates.

    A semi join first shrinks the satellite side to the keys that matter, so
    the following anti join compares two small frames; Spark's runtime bloom
    filter and AQE pick the cheap physical plan from real sizes.
    """
    keys = satellite.select("log_file_name", "log_file_row_id").where(
        F.col("log_file_name").isNotNull() & F.col("log_file_row_id").isNotNull()
    )
    wanted = candidates.select(
        F.col("stage_file").alias("log_file_name"), F.col("file_row_number").alias("log_file_row_id")
    ).distinct()
    return keys.join(wanted, on=["log_file_name", "log_file_row_id"], how="left_semi").distinct()

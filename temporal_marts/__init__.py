"""Point-in-time (PIT) and sequence-number (SNOPIT) snapshot tables on Spark.

Given satellites -- tables of attribute versions that carry a business key, a
load timestamp and a row id -- the package builds a calendar dimension, hash
keys, full-copy and true as-of snapshot tables, the information marts that
resolve snapshot pointers into business columns, and the data checks that keep
those tables honest.  Everything is a DataFrame or Spark SQL job.

Layout:

* ``functions``  -- Column expressions: hash keys, load seconds, calendars,
  event-time parsing.
* ``sources``    -- declared table layouts, readers and partition-replacing
  writers.
* ``operators``  -- DataFrame -> DataFrame building blocks (snapshots,
  sequence numbers, as-of tables, marts, checks, staged-line ingest).
* ``plans``      -- runnable jobs over a folder of tables, one per report or
  load, each taking ``(spark, tables_dir)``.
* ``streaming``  -- Structured Streaming versions of ingest and as-of upkeep.
"""

from temporal_marts.functions.keys import SourceSpec, hash_key, link_hash_key, load_second, utc_date

__all__ = ["SourceSpec", "hash_key", "link_hash_key", "load_second", "utc_date"]

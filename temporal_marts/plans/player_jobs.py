"""Jobs about players: their addresses over time, and the state before each purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from temporal_marts.operators import players
from temporal_marts.sources import gamelogs, sinks


def player_address_satellite(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Store a player satellite with one version per change of address; return it.

    The satellite is rebuilt as a whole, since a late event can split a version.
    """
    target = target or f"{sinks.new_run_dir(spark, 'player_address')}/player_address"
    players.address_versions(gamelogs.read(spark, tables_dir, "game_logs")).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def purchase_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each purchase with its player's history as known at that moment, free of later events and late loads."""
    return players.purchase_context(gamelogs.read(spark, tables_dir, "game_logs"))

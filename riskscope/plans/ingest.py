"""Ingest jobs: validated loads of the landed tables and the curated current-state table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskscope.plans.jobs import output_path
from riskscope.schemas import REFERENCE_TABLES
from riskscope.session import dataset_dir
from riskscope.sources import curated, loaders
from riskscope.sources.tables import table_path


def load_risk_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw event feed of ``data_dir`` into the typed raw event table (with quarantine)."""
    out = loaders.load_table(spark, "risk_events", table_path(data_dir, "risk_events"), dataset_dir(spark, data_dir))
    return out["table"]


def load_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily volumes of ``data_dir`` into the typed volume table (with quarantine)."""
    out = loaders.load_table(spark, "volume_daily", table_path(data_dir, "volume_daily"), dataset_dir(spark, data_dir))
    return out["table"]


def load_reference_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the five reference tables of ``data_dir`` and report their key violations."""
    sources = {name: table_path(data_dir, name) for name in REFERENCE_TABLES}
    return loaders.load_reference_tables(spark, sources, output_path(spark, data_dir, "reference"))


def event_feed_upsert(spark: SparkSession, landing: str, table: str, buckets: int = curated.DEFAULT_BUCKETS) -> DataFrame:
    """Merge every new or changed batch (``<landing>/batch=<id>``) into the curated table at ``table``."""
    return curated.upsert_landed(spark, landing, table, buckets)

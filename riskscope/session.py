"""Session settings and the shared storage locations jobs write to.

Jobs never pick machine-local folders on their own. Written tables go under the warehouse folder
named by ``spark.riskscope.warehouse``; when that is unset they go under the cluster's shared
``spark.checkpoint.dir``, which is also where lineage is cut with ``DataFrame.checkpoint()``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.riskscope.warehouse"

# Settings the library relies on: ANSI arithmetic, UTC day boundaries, adaptive execution so
# shuffle partition counts and join strategies follow runtime sizes, and skew-join splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "riskscope", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the library relies on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_session_defaults(spark)
    return spark


def apply_session_defaults(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session (static settings are left alone)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints; raises when none is configured."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for the tables jobs write."""
    path = spark.conf.get(WAREHOUSE_CONF, None)
    if path:
        return path.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/riskscope-warehouse"


def dataset_dir(spark: SparkSession, data_dir: str) -> str:
    """Output folder for jobs run over the tables in ``data_dir``.

    Outputs are keyed by their input folder, so runs over different inputs never overwrite
    each other while a run over the same input replaces its own earlier output.
    """
    norm = os.path.normpath(data_dir)
    tag = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    return f"{warehouse_dir(spark)}/{os.path.basename(norm) or 'data'}-{tag}"

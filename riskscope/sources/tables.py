"""Reading the model's tables from a data folder.

A data folder holds one dataset per table, stored as ``<folder>/<table>.parquet`` (a Parquet file or
a folder of Parquet files). Tables are always read under their declared schema, so a scan reads only
the columns a plan uses and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.schemas import TABLES

# CSV options: a doubled quote escapes a quote, and only an unquoted empty field is NULL (an
# empty quoted string stays an empty string), so missing and blank text stay distinguishable.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "\u0000",
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
#: For reads without a quarantine: a value that doesn't fit its type stops the job instead of becoming NULL.
STRICT_CSV = {**CSV_OPTIONS, "mode": "FAILFAST"}

# Exported CSV: all values are quoted, and ``\\N`` stands for NULL. Text that looks like this mark, with any
# number of backslashes, is written with one more.
EXACT_CSV = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "nullValue": "\\N",
    "emptyValue": "",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def marked_text(df: DataFrame, stored: bool = False) -> DataFrame:
    """``df`` with one more backslash in texts that look like the mark for NULL or, if ``stored``, one less."""
    find, put = (r"^\\(\\+N)$", "$1") if stored else (r"^(\\+N)$", r"\\$1")
    return df.withColumns({name: F.regexp_replace(F.col(f"`{name}`"), find, put) for name, kind in df.dtypes if kind == "string"})


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` under its declared schema."""
    schema, _ = TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_path(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Read every ``fmt`` file under ``path`` (a file or a folder, subfolders included) as table ``name``.

    Landing folders are read recursively, so files delivered into dated or numbered subfolders
    are all picked up.
    """
    schema, _ = TABLES[name]
    reader = spark.read.schema(schema).option("recursiveFileLookup", "true")
    if fmt == "csv":
        return reader.options(**STRICT_CSV).option("pathGlobFilter", "*.csv").csv(path)
    if fmt == "parquet":
        return reader.parquet(path)
    raise ValueError(f"unsupported format: {fmt}")


class Tables:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)

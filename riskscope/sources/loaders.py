"""Validated loading of landed files into typed tables.

A load reads every file of a landing path under the table's declared schema:

* a file whose columns do not match the schema is rejected as a whole and reported;
* a row that lacks its required fields, or whose text does not convert to the declared type (CSV),
  goes to the quarantine with the reason;
* every other row reaches the typed table unchanged (repeats, NULLs, odd values and all).

Rows and quarantine are written in one pass, as two partitions (``load_status``) of one dataset, so
the input is read once and output plus quarantine hold every row of the accepted files exactly once.
Rerunning the load on the same files overwrites the dataset with the same rows.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from riskscope.schemas import REFERENCE_TABLES, TABLES, VOLUME_COLUMNS
from riskscope.sources.tables import CSV_OPTIONS, STRICT_CSV

VALID, QUARANTINE = "valid", "quarantine"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
# Fields a row must have to be loaded, per table.
REQUIRED = {"risk_events": ["event_id", "ingested_at"], "volume_daily": ["date"]}
#: Tables whose text may hold line breaks. Spark can't split their CSV files between tasks.
MULTI_LINE = {"risk_events"}
# Column order of each typed output table.
OUTPUT_COLUMNS = {"volume_daily": VOLUME_COLUMNS}


def _normalise(name: str) -> str:
    return re.sub(r"[^0-9a-z]", "", name.lower())


def _arrow_type_names(schema: T.StructType) -> list[tuple[str, str]]:
    arrow = to_arrow_schema(schema)
    return [(f.name, _arrow_kind(str(f.type))) for f in arrow]


def _arrow_kind(type_name: str) -> str:
    """Arrow type names reduced to what matters for a match (string widths and time zones do not)."""
    if type_name in ("string", "large_string", "utf8", "large_utf8"):
        return "string"
    if type_name.startswith("timestamp"):
        return "timestamp"
    return type_name


def check_files(spark: SparkSession, files: list[str], schema: T.StructType, fmt: str) -> DataFrame:
    """One row per file: ``source_file``, ``accepted`` and the ``reason`` of a rejection.

    Parquet footers (or CSV header lines) are read inside tasks, a few files per task, so checking
    many files does not funnel through the driver.
    """
    expected = _arrow_type_names(schema)
    wanted_names = [n for n, _ in expected]

    def check(batches):
        import io

        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        for pdf in batches:
            accepted, reasons = [], []
            for path in pdf["source_file"]:
                try:
                    fs, rel = pafs.FileSystem.from_uri(path)
                    if fmt == "parquet":
                        found = [(f.name, _arrow_kind(str(f.type))) for f in pq.read_schema(rel, filesystem=fs)]
                        ok = found == expected or sorted(found) == sorted(expected)
                        reason = None if ok else f"columns {found} do not match the declared schema"
                    else:
                        with fs.open_input_stream(rel) as raw:
                            header = io.TextIOWrapper(raw, encoding="utf-8").readline().rstrip("\r\n")
                        names = [h.strip().strip('"') for h in header.split(",")]
                        ok = [_normalise(n) for n in names] == [_normalise(n) for n in wanted_names]
                        reason = None if ok else f"header {names} does not match the declared columns"
                except Exception as exc:  # an unreadable file is rejected with the error as reason
                    ok, reason = False, f"unreadable: {exc}"
                accepted.append(ok)
                reasons.append(reason)
            yield pd.DataFrame({"source_file": pdf["source_file"], "accepted": accepted, "reason": reasons})

    listing = spark.createDataFrame([(f,) for f in files], "source_file string")
    return listing.mapInPandas(check, "source_file string, accepted boolean, reason string")


def list_files(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> list[str]:
    """Files under ``path`` (a file or a folder) in the given format."""
    reader = spark.read.schema(schema).option("recursiveFileLookup", "true")
    if fmt == "csv":
        return sorted(reader.option("pathGlobFilter", "*.csv").csv(path).inputFiles())
    return sorted(reader.option("pathGlobFilter", "*.parquet").parquet(path).inputFiles())


def _read_rows(spark: SparkSession, files: list[str], schema: T.StructType, fmt: str, multi_line: bool) -> DataFrame:
    """Rows of accepted files with ``source_file`` and a ``_bad`` list of columns that failed to convert."""
    if fmt == "parquet":
        df = spark.read.schema(schema).parquet(*files)
        return df.withColumn("source_file", F.col("_metadata.file_path")).withColumn("_bad", F.array().cast("array<string>"))
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields] + [T.StructField("_malformed", T.StringType())])
    raw = spark.read.schema(text_schema).options(**CSV_OPTIONS, multiLine=multi_line, columnNameOfCorruptRecord="_malformed").csv(files)
    value = {f.name: F.col(f.name) if isinstance(f.dataType, T.StringType) else F.nullif(F.trim(f.name), F.lit("")) for f in schema.fields}
    typed = [value[f.name].try_cast(f.dataType).alias(f.name) for f in schema.fields]
    failed = [F.when(value[f.name].isNotNull() & value[f.name].try_cast(f.dataType).isNull(), F.lit(f.name))
              for f in schema.fields if not isinstance(f.dataType, T.StringType)]
    failed.append(F.when(F.col("_malformed").isNotNull(), F.lit("the number of fields")))
    bad = F.filter(F.array(*failed), lambda x: x.isNotNull())
    return raw.select(*typed, F.col("_metadata.file_path").alias("source_file"), bad.alias("_bad"))


def load_table(spark: SparkSession, name: str, source: str, out_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Load the files under ``source`` as table ``name`` into ``out_dir``.

    Returns the stored ``table`` (typed rows), ``quarantine`` (rows with ``reason``) and
    ``rejected_files`` (files with ``reason``).
    """
    schema, _ = TABLES[name]
    files = list_files(spark, source, schema, fmt)
    # One verdict per file: the driver needs the accepted file names to read them, as for any file scan.
    verdicts = check_files(spark, files, schema, fmt).collect()
    rejected_path = f"{out_dir}/{name}_rejected_files"
    rejected = [(v["source_file"], v["reason"]) for v in verdicts if not v["accepted"]]
    spark.createDataFrame(rejected, "source_file string, reason string").write.mode("overwrite").parquet(rejected_path)
    accepted = [v["source_file"] for v in verdicts if v["accepted"]]
    columns = OUTPUT_COLUMNS.get(name, schema.fieldNames())
    dataset = f"{out_dir}/{name}_load"
    if accepted:
        rows = _read_rows(spark, accepted, schema, fmt, name in MULTI_LINE)
        reasons = [F.when(F.col(c).isNull(), F.lit(f"missing {c}")) for c in REQUIRED.get(name, [])]
        reason_list = F.concat(F.filter(F.array(*reasons), lambda x: x.isNotNull()) if reasons else F.array().cast("array<string>"),
                               F.transform("_bad", lambda c: F.concat(F.lit("bad value in "), c)))
        tagged = rows.select(
            *columns, "source_file",
            F.when(F.size(reason_list) > 0, F.array_join(reason_list, "; ")).alias("reason"),
        ).withColumn("load_status", F.when(F.col("reason").isNull(), F.lit(VALID)).otherwise(F.lit(QUARANTINE)))
        # With a file open for each of the two, tasks needn't sort their rows by status, which would hold all of them.
        before = spark.conf.get(OPEN_FILES)
        spark.conf.set(OPEN_FILES, 2)
        try:
            tagged.write.mode("overwrite").partitionBy("load_status").parquet(dataset)
        finally:
            spark.conf.set(OPEN_FILES, before)
    else:
        empty = spark.createDataFrame([], schema).select(*columns).withColumn("source_file", F.lit(None).cast("string"))
        empty = empty.withColumn("reason", F.lit(None).cast("string")).withColumn("load_status", F.lit(VALID))
        empty.write.mode("overwrite").partitionBy("load_status").parquet(dataset)
    out_schema = T.StructType([schema[c] for c in columns])
    stored_schema = T.StructType([*out_schema.fields, T.StructField("source_file", T.StringType()),
                                  T.StructField("reason", T.StringType()), T.StructField("load_status", T.StringType())])
    stored = spark.read.schema(stored_schema).parquet(dataset)
    table = stored.where(F.col("load_status") == VALID).select(*[F.col(f.name).cast(f.dataType) for f in out_schema])
    quarantine = stored.where(F.col("load_status") == QUARANTINE).drop("load_status")
    rejected_files = spark.read.schema("source_file string, reason string").parquet(rejected_path)
    return {"table": table, "quarantine": quarantine, "rejected_files": rejected_files}


def load_reference_tables(spark: SparkSession, sources: dict[str, str], out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Store each reference table under its schema and report its key violations.

    One row per table: rows read, rows with a NULL key and key values held by more than one row.
    Violations are reported, not repaired.
    """
    reports = []
    for name in REFERENCE_TABLES:
        schema, key = TABLES[name]
        reader = spark.read.schema(schema)
        df = reader.options(**STRICT_CSV).csv(sources[name]) if fmt == "csv" else reader.parquet(sources[name])
        path = f"{out_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        stored = spark.read.schema(schema).parquet(path)
        per_key = stored.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        reports.append(
            per_key.agg(
                F.sum("n").alias("row_count"),
                F.sum(F.when(F.col(key).isNull(), F.col("n")).otherwise(0)).alias("null_key_rows"),
                F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).alias("repeated_key_values"),
            ).select(
                F.lit(name).alias("table_name"),
                *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                  for c in ("row_count", "null_key_rows", "repeated_key_values")],
            )
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out

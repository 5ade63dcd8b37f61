"""Repair of spelling variants in the category columns of both feeds.

Two texts have the same form if they agree in composed Unicode (NFC), without outer blanks and in lower case.
Forms are worked out once for each distinct value. The few repairs found are a table of their own, which is
joined to the feeds; a value that isn't in it is allowed.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscope.operators.quality import CONFORMANCE_COLUMNS, allowed_values

VOLUME_CATEGORIES = ["booking_location", "team", "product"]


def text_form(text: str) -> str:
    return unicodedata.normalize("NFC", text).strip(" ").lower()


def _forms(texts: pd.Series) -> pd.Series:
    return texts.map(text_form, na_action="ignore")


def value_repairs(current: DataFrame, volume: DataFrame, locations: DataFrame, teams: DataFrame, products: DataFrame) -> DataFrame:
    """(column_name, value, repaired): every value of either feed that isn't allowed, and what it stands for.

    ``repaired`` is the one allowed value of the same form, or NULL if there is none or more than one.
    """
    form = F.pandas_udf(_forms, "string")
    pairs = [df.select(F.inline(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns))))
             for df, columns in ((current, CONFORMANCE_COLUMNS), (volume, VOLUME_CATEGORIES))]
    found = pairs[0].unionByName(pairs[1]).where("value is not null").distinct()
    allowed = allowed_values(locations, teams, products).where("value is not null").distinct()
    targets = allowed.withColumn("form", form("value")).groupBy("column_name", "form").agg(F.min("value").alias("repaired"), F.count("*").alias("n")).where("n = 1")
    wrong = found.join(allowed, ["column_name", "value"], "left_anti").withColumn("form", form("value"))
    return wrong.join(targets, ["column_name", "form"], "left").select("column_name", "value", "repaired")


def conformed(df: DataFrame, columns: list[str], repairs: DataFrame, locations: DataFrame) -> DataFrame:
    """``df`` with its category ``columns`` and the region repaired, and how many of them stay ``unresolved``.

    The region becomes that of the repaired location, unless the location or its region is unknown.
    """
    out, order = df.withColumn("unresolved", F.lit(0)), df.columns
    for column in columns:
        own = repairs.where(F.col("column_name") == column).select(F.col("value").alias(column), F.col("repaired").alias("_repaired"), F.lit(1).alias("_wrong"))
        left = F.coalesce(F.when(F.col("_repaired").isNull(), F.col("_wrong")), F.lit(0))
        out = out.join(own, column, "left").withColumns({column: F.coalesce("_repaired", column), "unresolved": F.col("unresolved") + left}).drop("_repaired", "_wrong")
    regions = locations.select("booking_location", F.col("region").alias("_region"))
    out = out.join(regions, "booking_location", "left").withColumn("region", F.coalesce("_region", "region"))
    return out.select(*order, "unresolved")

"""Turns a table of documents into token sequences for language-model training.

Stages run in the order of ``STAGES``. Each takes the documents that the one before kept, and its result is
stored as Parquet before the next begins, so a stopped run loses one stage at most. All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.llm.blocks import small_batches
from riskscope.llm.decontamination import find_benchmark_text
from riskscope.llm.near_dedup import remove_near_duplicates
from riskscope.llm.quality import KEEP_FROM, fit_quality, held_out, quality_score
from riskscope.llm.tokens import decode, read_definition, with_tokens
from riskscope.llm.window_dedup import remove_repeated_windows
from riskscope.session import checkpoint_dir

PASSAGE_WORDS = 50


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that resemble those labelled as bad."""
    small_batches(spark)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    return docs.where(quality_score(fit_quality(docs, labels)) >= KEEP_FROM)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles agree to 80 % or more."""
    return remove_near_duplicates(docs, words=5, threshold=0.8)


def apart(docs: DataFrame) -> DataFrame:
    """(doc_id, text, original): all other columns out of the way of those that an operator adds."""
    return docs.select("doc_id", "text", F.struct([c for c in docs.columns if c != "text"]).alias("original"))


def restored(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` from rows that came from ``apart``, but for those ``changed``."""
    values = {c: F.col("original")[c] for c in docs.columns if c != "text"} | {"text": F.col("text")} | changed
    return rows.select(*(values[c].alias(c) for c in docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of ``PASSAGE_WORDS`` words or more that occur earlier, and count what is left in ``n_chars``."""
    cut = remove_repeated_windows(apart(docs), PASSAGE_WORDS)
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("original.n_chars"))
    return restored(cut, docs, n_chars=length.cast(docs.schema["n_chars"].dataType))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages cover a twentieth or more."""
    found = find_benchmark_text(apart(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return restored(found.where(~F.col("contaminated")), docs)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text as a model would see it."""
    definition = read_definition("word_bpe_49k.json")
    tokens = with_tokens(docs.select("doc_id", "lang", "source", "text"), definition).drop("text")
    return tokens.select("*", F.size("tokens").alias("n_tokens"), decode(definition, "tokens").alias("decoded"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicate removal", keep_one_of_each_group),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_text),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; results are stored in the checkpoint folder."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

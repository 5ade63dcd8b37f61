"""Text quality from how well a text compresses under dictionaries of good and of bad text.

A zstandard dictionary is trained on labelled good text and another on bad text. A text is cut into small
blocks, each compressed under either dictionary, so that long texts lean on the dictionaries as much as
short ones. The difference of both compressed sizes, divided by the larger, shows which kind the text
resembles; a logistic model fitted on further labelled texts turns it, with the two compression ratios,
into a probability. Only the text takes part in a score.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskscope.llm.blocks import small_batches

BLOCK = 1024
DICTIONARY_BYTES = 32 << 10
LEVEL = 3
KEEP_FROM = 0.3


def _blocks(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    return [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]


def _dictionary(texts: list[str]) -> bytes:
    """A trained dictionary, or the text itself where there is too little to train one."""
    blocks = [b for text in texts for b in _blocks(text)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-DICTIONARY_BYTES:] or b" " * 8


@lru_cache(maxsize=8)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False)


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the calibration; without labelled text of both kinds, a constant score."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def features(self, texts) -> np.ndarray:
        rows = []
        for text in texts:
            blocks = _blocks(text)
            size = sum(map(len, blocks)) + 16
            good, bad = (sum(len(_compressor(d).compress(b)) for b in blocks) for d in (self.good, self.bad))
            rows.append(((bad - good) / max(bad, good, 1), good / size, bad / size))
        x = np.array(rows, float).reshape(-1, 3)
        return np.column_stack([np.ones(len(x)), x, x**2, x[:, 0] * x[:, 1]])

    def scores(self, texts) -> np.ndarray:
        if not self.good:
            return np.full(len(texts), self.weights[0])
        return _sigmoid(self.features(texts) @ np.array(self.weights))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 30) -> np.ndarray:
    """Logistic regression by damped Newton steps on standardised columns; the first column is constant."""
    mean, scale = x.mean(0), x.std(0) + 1e-9
    mean[0], scale[0] = 0, 1
    z = (x - mean) / scale
    w = np.zeros(z.shape[1])
    for _ in range(steps):
        p = _sigmoid(z @ w)
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + np.eye(len(w)), z.T @ (y - p) - w)
        w += step / max(1, np.abs(step).max() / 2)
    w = w / scale
    w[0] -= mean[1:] @ w[1:]
    return w


def fit_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = 3000) -> QualityModel:
    """Learn from at most ``sample_rows`` labelled documents of each kind.

    The sample is the labelled rows with the smallest hashes of their ids, so it is spread over the whole
    table. Two thirds go into the dictionaries, the rest calibrates the score.
    """
    wanted = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    picked = [wanted.where(F.col("quality") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows) for kind in (0, 1)]
    sample = documents.select("doc_id", "text").join(F.broadcast(picked[0].unionAll(picked[1])), "doc_id")
    rows = sorted((r.doc_id * 0x9E3779B1 % (1 << 32), r.text or "", r.quality) for r in sample.collect())
    good, bad = ([text for _, text, quality in rows if quality == kind] for kind in (1, 0))
    if not good or not bad:
        return QualityModel(b"", b"", (len(good) / len(rows) if rows else 0.5,))
    cut = [-(-2 * len(texts) // 3) for texts in (good, bad)]
    model = QualityModel(_dictionary(good[: cut[0]]), _dictionary(bad[: cut[1]]), ())
    texts = good[cut[0] :] + bad[cut[1] :]
    if not texts:
        return QualityModel(b"", b"", (0.5,))
    kinds = np.repeat([1.0, 0.0], [len(good) - cut[0], len(bad) - cut[1]])
    share = wanted.agg(F.avg("quality")).first()[0]
    weights = _logistic(model.features(texts), kinds)
    weights[0] += np.log(share / (1 - share)) - np.log(max(kinds.sum(), 0.5) / max(len(kinds) - kinds.sum(), 0.5))
    return QualityModel(model.good, model.bad, tuple(weights))


def quality_score(model: QualityModel, text: Column | str = "text") -> Column:
    """Probability that a text is good; a null text counts as empty."""

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts))

    return F.pandas_udf(score, "double")(text)


def held_out() -> Column:
    """One fifth of the documents, by a checksum of their ids, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_report(spark, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that aren't held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    small_batches(spark)
    scored = documents.select("doc_id", held_out().alias("held_out"), quality_score(fit_quality(documents, labels.where(~held_out()))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))

"""Quality classifier by compression.

Two zstandard dictionaries are filled with good and with bad labelled texts. A text like the good ones gets smaller with the first than
with the second. The difference in compressed size for each byte of text,
calibrated by logistic regression on other labelled rows, is the score.

Fitting uses at most ``SAMPLE_DOCS`` labelled documents of each class, chosen
by a hash of their id. Scoring is one pass over the rows without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from loanbook.llm.columns import add_columns

#: Labelled documents of each class: two thirds fill the dictionaries, the rest calibrate.
SAMPLE_DOCS = 2000
LEVEL = 6
PIECE_BYTES = 4096
#: A text's difference counts as if this many average bytes came with it, so that short texts score near the average.
PRIOR_BYTES = 50
ACCEPT = 0.7


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries, the mean difference a byte, and the calibration's intercept and slope."""

    good: bytes
    bad: bytes
    mean: float
    intercept: float
    slope: float


@lru_cache(maxsize=4)
def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    own = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    own.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=own, write_content_size=False)


def _compressed_size(compressor: zstandard.ZstdCompressor, text: bytes) -> int:
    """Bytes of all pieces of ``text``; an empty text is one empty piece."""
    return sum(len(compressor.compress(text[i:i + PIECE_BYTES])) for i in range(0, max(len(text), 1), PIECE_BYTES))


def _add_number(df: DataFrame, text: str, out: str, model: QualityModel, number) -> DataFrame:
    """``df`` with a double computed from (model, size with bad, size with good, bytes) of its text."""
    sent = df.sparkSession.sparkContext.broadcast(model)  # about 1 MB

    def measure(texts: pa.Array) -> list[pa.Array]:
        model = sent.value
        good, bad = _compressor(model.good), _compressor(model.bad)
        raw = ((x.as_py() or "").encode() for x in texts)
        sizes = np.array([(_compressed_size(bad, x), _compressed_size(good, x), len(x)) for x in raw], np.float64).reshape(-1, 3)
        return [pa.array(number(model, *sizes.T), pa.float64())]

    return add_columns(df, text, [StructField(out, DoubleType())], measure)


def _difference(model: QualityModel, bad: np.ndarray, good: np.ndarray, size: np.ndarray) -> np.ndarray:
    return (bad - good + PRIOR_BYTES * model.mean) / (size + PRIOR_BYTES)


def _score(model: QualityModel, bad: np.ndarray, good: np.ndarray, size: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(model.intercept + model.slope * _difference(model, bad, good, size), -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Intercept and slope by Newton's method, with a slight pull to zero."""
    scale = x.std() or 1.0
    a, b = np.stack([np.ones_like(x), x / scale], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ b, -30, 30)))
        step = np.linalg.solve((a * (weight * p * (1 - p))[:, None]).T @ a + 1e-3 * np.eye(2), a.T @ (weight * (y - p)) - 1e-3 * b)
        b += step
        if np.abs(step).max() < 1e-9:
            break
    return float(b[0]), float(b[1] / scale)


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality 0 or 1) and the texts of those documents.

    Labels that are null, or whose document is missing, are left out. If a
    class has no rows, all texts score the share of the other (0.5 without any
    labels).
    """
    spark = docs.sparkSession
    labels = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").cast("int").alias("quality")).dropDuplicates(["doc_id"])
    shares = {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}  # two rows
    if len(shares) < 2:
        base = {(): 0.0, (0,): -30.0, (1,): 30.0}[tuple(shares)]
        return QualityModel(b"", b"", 0.0, base, 0.0)
    chosen = None
    for q in (0, 1):
        own = labels.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS)
        chosen = own if chosen is None else chosen.unionByName(own)
    chosen = chosen.withColumn("fits", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) > 0)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null")  # at most 2 * SAMPLE_DOCS ids
    known = sorted(rows.where("fits").select("doc_id", "quality", "text").collect())
    content = [b"\n".join(r["text"].encode() for r in known if r["quality"] == q) for q in (0, 1)]
    draft = QualityModel(content[1], content[0], 0.0, 0.0, 0.0)
    sizes = _add_number(rows.where("not fits").withColumn("bytes", F.octet_length("text")), "text", "saved", draft,
                        lambda _, bad, good, size: bad - good).select("quality", "bytes", "saved").toPandas()
    if sizes["quality"].nunique() < 2:
        share = (shares[1] + 1) / (sum(shares.values()) + 2)
        return QualityModel(content[1], content[0], 0.0, float(np.log(share / (1 - share))), 0.0)
    y, saved, size = (sizes[c].to_numpy(float) for c in ("quality", "saved", "bytes"))
    weight = np.where(y == 1, shares[1] / (y == 1).sum(), shares[0] / (y == 0).sum())
    weight *= len(y) / weight.sum()  # both classes as common as among all labels
    draft = QualityModel(content[1], content[0], float((weight * saved / (size + PRIOR_BYTES)).sum() / len(y)), 0.0, 0.0)
    return QualityModel(draft.good, draft.bad, draft.mean, *_logistic(_difference(draft, saved, 0.0, size), y, weight))


def score_quality(df: DataFrame, model: QualityModel, text: str = "text", out: str = "score") -> DataFrame:
    """Add the probability that a text is good, 0 to 1; null counts as empty.

    Other columns pass through; one that has the name ``out`` is replaced.
    """
    return _add_number(df, text, out, model, _score)


def held_out(column: str = "doc_id"):
    """True for the quarter of ids that no model learns from."""
    return F.crc32(F.col(column).cast("string")) % 4 == 2


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learnt from three quarters of the labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out()))
    scored = score_quality(docs, model).drop("text")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))

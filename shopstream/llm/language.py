"""Language identification with multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
ODD = np.uint32(0x9E3779B1)
NO_LETTERS = re.compile(r"[\W\d_]+")
CHUNK = 1 << 18
# A posterior over thousands of n-grams is always 0 or 1. The score weighs the mean
# evidence of an n-gram as if the text had this many, or fewer if it is shorter.
SCORE_GRAMS = 40


@dataclass
class Model:
    """Learned labels and the log-probability of each bucket under each of them."""

    labels: list[str]
    log_probs: np.ndarray  # (BUCKETS, labels), float32


def _buckets(text: str) -> Iterator[np.ndarray]:
    """Hash buckets of all n-grams of the letters of a text, chunk by chunk."""
    letters = " " + NO_LETTERS.sub(" ", text.lower()).strip() + " "
    codes = np.frombuffer(letters.encode("utf-32-le"), "<u4")
    for at in range(0, len(codes), CHUNK):
        part = codes[at:at + CHUNK + max(ORDERS) - 1]
        hashed, found = np.zeros(len(part), np.uint32), []
        for n in range(1, max(ORDERS) + 1):
            hashed = (hashed[:len(part) - n + 1] + part[n - 1:]) * ODD
            hashed = hashed ^ (hashed >> np.uint32(15))
            size = min(CHUNK, max(len(codes) - at - n + 1, 0))
            if n in ORDERS:
                found.append(hashed[:size] & np.uint32(BUCKETS - 1))
        yield np.concatenate(found)


def _has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def train(docs: DataFrame, max_docs: int = 4000, smoothing: float = 0.5, id_col: str = "doc_id",
          text_col: str = "text", lang_col: str = "lang") -> Model:
    """Learn from the rows of ``docs`` that have a label.

    The n-grams of about ``max_docs`` whole documents of each label are counted,
    chosen by a hash of their id; labels with fewer give all they have. The
    number of labels has to be small: the model has one column for each.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    labels = sorted(sizes)
    if not labels:
        return Model([], np.zeros((BUCKETS, 0), np.float32))
    share = F.lit(0.0)
    for label in labels:
        share = F.when(F.col(lang_col) == label, min(1.0, max_docs / sizes[label])).otherwise(share)
    chance = F.pmod(F.xxhash64(F.lit("train"), F.col(id_col)), F.lit(1 << 20)) / float(1 << 20)
    index = {label: i for i, label in enumerate(labels)}

    def count(batches):
        counts = np.zeros((len(labels), BUCKETS), np.int64)
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if _has_letter(text):
                    for found in _buckets(text):
                        counts[index[lang]] += np.bincount(found, minlength=BUCKETS)
        at = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(at[0], pa.int32()), pa.array(at[1], pa.int32()), pa.array(counts[at], pa.int64())],
            ["label", "bucket", "n"])

    chosen = labelled.where(chance < share).select(F.col(lang_col).alias("l"), F.col(text_col).alias("t"))
    sums = (chosen.repartition(12).mapInArrow(count, "label int, bucket int, n bigint")
            .groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.full((BUCKETS, len(labels)), smoothing)
    counts[sums["bucket"], sums["label"]] += sums["n"]
    return Model(labels, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def classify(text: str | None, model: Model) -> tuple[str, float]:
    """The most likely label of a text and a score from 0 to 1; ``und`` and 0 without letters."""
    if not model.labels or not _has_letter(text):
        return UNKNOWN, 0.0
    total, grams = np.zeros(len(model.labels)), 0
    for found in _buckets(text):
        total += model.log_probs[found].sum(axis=0, dtype=np.float64)
        grams += len(found)
    best = int(total.argmax())
    odds = np.exp((total - total[best]) * (min(grams, SCORE_GRAMS) / grams))
    return model.labels[best], float(1 / odds.sum())


def predict(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``(_id, _th, lang_pred, score)``, from the whole text and nothing else."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            found = [classify(t, shared.value) for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], ["_id", "_th", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("_id"), F.xxhash64(F.col(text_col)).alias("_th"),
                       F.col(text_col).alias("t"))
    kind = rows.schema["_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"_id {kind}, _th bigint, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: Model, min_score: float = 0.5, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose language is unknown or scores below ``min_score``; columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def identified(texts: pd.Series) -> pd.Series:
        found = (classify(t, shared.value) for t in texts)
        return pd.Series([lang != UNKNOWN and score >= min_score for lang, score in found], dtype=bool)

    return docs.where(identified(F.col(text_col)))

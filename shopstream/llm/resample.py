"""Drawing the documents that look most like a target corpus.

Runs of words fall into hash buckets. The share of each bucket in the target,
against its share in the documents, is its gain; a document's weight is the mean
gain of its runs. Seeded noise turns the weights into a draw without
replacement: the highest scores are taken. Ranks come from a distributed radix
sort, least significant digit first. Each pass counts the digits per partition,
sums the counts up over all partitions, and so knows every row's next place.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.tables import stored

DIGIT_BITS = 12
ROWS = 1 << 18  # rows of one partition in the radix sort
# letters A-Z in lower case; bytes below 128 that are neither letters nor digits become spaces
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


def run_buckets(words: list[bytes], longest: int, buckets: int) -> np.ndarray:
    """The hash bucket of every run of 1 to ``longest`` consecutive words."""
    runs = list(map(crc32, words))
    for n in range(2, longest + 1):
        runs += [crc32(b" ".join(words[i:i + n])) for i in range(len(words) - n + 1)]
    return np.array(runs, np.int64) % buckets


def bucket_counts(docs: DataFrame, longest: int, buckets: int, text_col: str = "text") -> np.ndarray:
    """How many runs of words of all documents fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                total += np.bincount(run_buckets(words_of(text), longest, buckets), minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    counts = docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "bucket bigint, n bigint")
    found = np.zeros(buckets, np.int64)
    for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most one row per bucket
        found[row["bucket"]] = row["n"]
    return found


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's smoothed share in the target over that in the source."""
    n = len(target)
    up, down = float(source.sum() + n), float(target.sum() + n)
    return np.array([math.floor(1000 * math.log((t + 1) * up / ((s + 1) * down)))
                     for t, s in zip(target.tolist(), source.tolist())], np.int64)


def noise(seed: int, name: object) -> int:
    """Thousandths of a Gumbel variate that depends on the seed and a document's id only."""
    h = int(sha256(f"{seed}:{name}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def radix_ranks(rows: DataFrame, keys: dict[str, bool]) -> DataFrame:
    """Add ``place``, each row's rank from 0 by the columns of ``keys``, whose values tell whether they descend.

    The columns are integers, the first is the most significant, and NULL comes
    first. Every partition holds up to ``ROWS`` places, so no task grows with
    the table, and equal keys spread like any others. Rows that are equal in all
    keys take the places of their group in the order of a hash of the row.
    """
    limits = rows.agg(F.count("*").alias("n"), *[f(k).alias(f"{f.__name__}_{k}") for k in keys for f in (F.min, F.max)])
    limits = limits.first().asDict()
    if not limits["n"]:
        return rows.withColumn("place", F.lit(0).cast("bigint"))
    parts = -(-limits["n"] // ROWS)
    spread = F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns])
    placed = rows.withColumn("_part", F.pmod(spread, F.lit(parts))).withColumn("place", spread)
    for key, descends in reversed(keys.items()):
        low, high = (limits[f"{f}_{key}"] or 0 for f in ("min", "max"))
        value = F.lit(high) - F.col(key) if descends else F.col(key) - F.lit(low)
        value = F.coalesce(value + 1, F.lit(0))
        for shift in range(0, (high - low + 1).bit_length(), DIGIT_BITS):
            placed = _pass(placed, F.shiftrightunsigned(value, shift).bitwiseAND((1 << DIGIT_BITS) - 1))
    return placed.drop("_part")


def _pass(placed: DataFrame, digit: Column) -> DataFrame:
    """One stable counting sort by ``digit`` over all partitions."""
    placed = placed.withColumn("_digit", digit)
    counts = placed.groupBy("_digit", "_part").agg(F.count("*").alias("n"))
    # rows with smaller digits come before, whatever their partition; there are few digits
    digits = counts.groupBy("_digit").agg(F.sum("n").alias("n"))
    digits = digits.select("_digit", (F.sum("n").over(Window.orderBy("_digit")) - F.col("n")).alias("_smaller"))
    ahead = F.sum("n").over(Window.partitionBy("_digit").orderBy("_part")) - F.col("n")
    first = counts.withColumn("_ahead", ahead).join(F.broadcast(digits), "_digit")
    first = stored(first.select("_digit", "_part", (F.col("_smaller") + F.col("_ahead")).alias("_first")),
                   "radix-offsets")
    within = F.row_number().over(Window.partitionBy("_part", "_digit").orderBy("place"))
    moved = (placed.withColumn("_within", within).join(first, ["_part", "_digit"])
             .withColumn("place", F.col("_first") + F.col("_within") - 1)
             .withColumn("_part", F.floor(F.col("place") / ROWS)))
    return stored(moved.drop("_digit", "_first", "_within"), "radix-pass")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000,
             min_words: int = 20, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text",
             target_text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``(_id, n_words, n_features, weight, score, rank)``.

    Words are runs of letters, digits and characters beyond ASCII, in lower case
    of A to Z. Of the documents with ``min_words`` words, ``percent`` % are
    drawn, those with the highest scores; ``rank`` is 1 for the highest, ties go to smaller
    ids, and NULL tells that a document is not drawn. A text without words, NULL
    included, has weight 0. Equal rows are ranked one after the other. Ids are integers.
    """
    gains = bucket_gains(bucket_counts(target, longest, buckets, target_text_col),
                         bucket_counts(docs, longest, buckets, text_col))
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, runs, weights, scores = [], [], [], []
            for name, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = words_of(text)
                found = shared.value[run_buckets(words, longest, buckets)]
                weight = int(found.sum()) // max(len(found), 1)
                sizes.append(len(words))
                runs.append(len(found))
                weights.append(weight)
                scores.append(weight + noise(seed, name))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, pa.int64()) for c in (sizes, runs, weights, scores)]],
                ["_id", "n_words", "n_features", "weight", "score"])

    scored = stored(docs.select(F.col(id_col).cast("bigint").alias("_id"), F.col(text_col).cast("binary"))
                    .mapInArrow(score, "_id bigint, n_words bigint, n_features bigint, weight bigint, score bigint"),
                    "scores")
    fit = F.col("n_words") >= min_words
    drawn = scored.where(fit).count() * percent // 100
    ranked = radix_ranks(scored.where(fit), {"score": True, "_id": False})
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    return ranked.withColumn("rank", rank).drop("place").unionByName(
        scored.where(~fit).withColumn("rank", F.lit(None).cast("bigint")))

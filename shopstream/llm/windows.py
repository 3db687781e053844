"""Winnowed fingerprints of word or line sequences, in compiled column expressions.

A sequence becomes rows that each hold ``n`` consecutive hashes. All sums and
minima over a window are then plain expressions on one row, which Spark
compiles, instead of array functions per element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 6


def count_words(text: Column, gaps: str) -> Column:
    """Number of words between the gaps that pattern ``gaps`` matches; 0 for NULL."""
    parts = F.split(text, gaps)
    ends = F.when(F.get(parts, F.lit(0)) == "", 1).otherwise(0) + F.when(F.element_at(parts, -1) == "", 1).otherwise(0)
    return F.coalesce(F.greatest(F.size(parts) - ends, F.lit(0)), F.lit(0)).cast("bigint")


def shifted(df: DataFrame, hashes: str, n: int, keep: list[str]) -> DataFrame:
    """One row per position ``i`` of array ``hashes``: ``i`` and the hashes ``h0 .. h{n-1}`` from there.

    Values beyond the end are NULL.
    """
    h = F.col(hashes)
    shifts = [F.slice(h, F.lit(j + 1), F.greatest(F.size(h) - j, F.lit(0))).alias(f"h{j}") for j in range(n)]
    rows = df.where(F.size(h) > 0).select(*keep, F.posexplode(F.arrays_zip(*shifts)).alias("i", "z"))
    return rows.select(*keep, "i", *[F.col(f"z.h{j}").alias(f"h{j}") for j in range(n)])


def fingerprints(df: DataFrame, hashes: str, n: int, k: int, keep: list[str]) -> DataFrame:
    """``(i, gram)``: the fingerprint that each window of ``n`` items of array ``hashes`` selects.

    It is the smallest hash among the window's ``n - k + 1`` runs of ``k``
    items. So two sequences that share ``n`` consecutive items share a
    fingerprint at the same place within the shared part. ``BLOCK`` windows
    are worked on together, because they share most of their runs. The last
    windows of a sequence may reach beyond its end.
    """
    w = n - k + 1
    starts = F.sequence(F.lit(0), F.size(hashes) - 1, F.lit(BLOCK))
    parts = F.transform(starts, lambda s: F.struct(s.alias("s"), F.slice(hashes, s + 1, F.lit(BLOCK + n - 1)).alias("b")))
    blocks = df.where(F.size(hashes) > 0).select(*keep, F.explode(parts).alias("p")).select(*keep, "p.s", "p.b")
    grams = [F.xxhash64(*[F.get("b", F.lit(j + x)) for x in range(k)]).alias(f"g{j}") for j in range(BLOCK + w - 1)]
    least = [F.least(*[F.col(f"g{j + x}") for x in range(w)]) if w > 1 else F.col(f"g{j}") for j in range(BLOCK)]
    chosen = blocks.select(*keep, "s", *grams).select(*keep, "s", F.posexplode(F.array(*least)).alias("j", "gram"))
    return chosen.select(*keep, (F.col("s") + F.col("j")).alias("i"), "gram")


def covered(starts: Column, length: Column | int) -> Column:
    """Distinct positions inside the runs of ``length`` items that begin at ``starts``."""
    last = F.lit(length) if isinstance(length, int) else length
    return F.array_distinct(F.flatten(F.transform(starts, lambda s: F.sequence(s, s + last - 1))))

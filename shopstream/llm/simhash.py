"""Near-duplicates by SimHash with multi-index hashing.

A text's fingerprint has a bit set where more than half of its shingle hashes
have it. Two fingerprints that differ in few bits differ in at most half as
many in one of their two 32-bit segments. Each distinct fingerprint therefore
looks up its segments, and all values within that small Hamming ball of
them, in a table of segments, and the matches' full distance is verified.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.components import connected_components
from shopstream.llm.tables import join_key, packed, stored

HASH_SEED = 42
SEGMENT_BITS = 32
CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit integer; 0 without words.

    A-Z are lower-cased and words lie between ASCII white space. A text of
    fewer words than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(len(words) - shingle_words + 1, 1)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, CHUNK):  # in parts, so that very long texts need little memory
        shingles = zip(*(words[at + j:at + j + min(CHUNK, n - at)] for j in range(min(shingle_words, len(words)))))
        hashes = [xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(_id, _th, fp)`` for every row of ``docs``."""
    def run(batches):
        for batch in batches:
            fps = [fingerprint(t, shingle_words) for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(fps, pa.int64())],
                                             ["_id", "_th", "fp"])

    rows = docs.select(F.col(id_col).alias("_id"), F.xxhash64(F.col(text_col)).alias("_th"),
                       F.col(text_col).cast("binary").alias("t"))
    return rows.mapInArrow(run, f"_id {rows.schema['_id'].dataType.simpleString()}, _th bigint, fp bigint")


def near_fingerprints(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)``, ``a < b``, between distinct fingerprints ``fp`` that differ in at most ``max_bits`` bits.

    Of two segments within a distance, one holds the set bit where they
    differ; only flips from 0 to 1 are looked up from both sides if the
    ball's radius is 1, which halves the lookups.
    """
    radius = max_bits // 2
    low = (1 << SEGMENT_BITS) - 1
    part = lambda i: F.shiftrightunsigned("fp", i * SEGMENT_BITS).bitwiseAND(F.lit(low))
    segments = F.array(*[F.struct(F.lit(i).alias("i"), part(i).alias("value")) for i in range(2)])
    table = fps.select("fp", F.explode(segments).alias("s")).select("s.i", "s.value", F.col("fp").alias("b"))
    masks = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(SEGMENT_BITS), r)]
    ball = F.array(*[F.lit(m).cast("bigint") for m in masks])
    if radius == 1:
        ball = F.filter(ball, lambda m: F.col("value").bitwiseAND(m) == 0)
    probes = (table.select("i", "value", F.col("b").alias("a"), F.explode(ball).alias("mask"))
              .select("i", F.col("value").bitwiseXOR(F.col("mask")).alias("value"), "a", "mask"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    once = (F.col("mask") != 0) | (F.col("a") < F.col("b"))
    return (probes.join(table, ["i", "value"]).where(near & once & (F.col("a") != F.col("b")))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``(_id, _th, fp, component_id)``.

    ``component_id`` is the smallest id reachable over links between
    fingerprints; equal fingerprints are linked, those of texts without words
    (0) included. It is NULL only if no row of the component has an id.
    Copies meet in one fingerprint before any link is made, so a group of
    copies costs no more than one text. Of the links between different
    fingerprints none is left out.
    """
    rows = stored(fingerprints(docs, shingle_words, id_col, text_col), "simhash")
    distinct = rows.groupBy("fp").agg(F.min("_id").alias("first"))
    roots = connected_components(near_fingerprints(distinct, max_bits))
    classes = distinct.join(roots, F.col("fp") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fp"))
    ids = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = classes.select("fp", "root").join(ids, "root").select("fp", "component_id")
    return rows.join(classes, "fp").select("_id", "_th", "fp", "component_id")


def keep_one_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``docs`` with only the smallest id of each group of near-duplicates; columns unchanged.

    Rows without an id stay only if their whole group has none.
    """
    groups = near_duplicates(docs, shingle_words, max_bits, id_col, text_col)
    gone = groups.where(~F.col("_id").eqNullSafe(F.col("component_id"))).select("_id", "_th").distinct()
    return join_key(packed(docs, id_col, text_col), gone, "left_anti").select("_row.*")

"""Removing long byte strings that an earlier place already has, with a family of suffix arrays.

Every ``min_bytes`` long string of a text selects one suffix that starts inside
it, by a hash of the suffix's first ``HEAD`` bytes, so equal strings select equal
suffixes. The selected suffixes of a batch of documents, in the order of those
hashes, are its suffix array. Arrays form levels: once ``FANOUT`` of them have
the same size they are merged into one of the next level, and a suffix that two
of them hold is found there. A corpus that grows by batches so reads each
suffix only a logarithmic number of times.

Around found suffixes, matches are extended both ways. A stretch is all that the
strings which selected one suffix cover. Equal stretches match as a whole;
different ones around equal suffixes are compared string by string.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.tables import stored, temporary

HEAD = 40
BATCHES = 4
FANOUT = 4
PIECE = 1 << 20  # bytes that are hashed at once
ODD = np.uint64(0x9E3779B97F4A7C15)
LOW = np.uint64((1 << 32) - 1)
BYTE_VALUES = np.random.default_rng(40).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def _hashes(values: np.ndarray, n: int) -> np.ndarray:
    """A polynomial hash of each ``n`` consecutive values, from those of runs of 1, 2, 4, ... values."""
    size, total, length, scale = len(values) - n + 1, None, 0, np.uint64(1)
    width, factor = 1, ODD
    while True:
        if n & width:
            total = values[:size] * scale if total is None else total + values[length:length + size] * scale
            length, scale = length + width, scale * factor
        if 2 * width > n:
            return total ^ (total >> np.uint64(31))
        values = values[:-width] + values[width:] * factor
        width, factor = 2 * width, factor * factor


def _least(values: np.ndarray, n: int) -> np.ndarray:
    """The smallest of each ``n`` consecutive values."""
    width = 1
    while 2 * width <= n:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return np.minimum(values[:len(values) - n + width], values[n - width:])


def _pieces(docs: list[int], texts: list[bytes], n: int) -> Iterator[tuple[np.ndarray, list[tuple[int, int, int]]]]:
    """Texts joined to arrays of about ``PIECE`` bytes, with ``(doc, place in its text, size)`` of each part.

    Long texts are cut so that every string of ``n`` bytes lies in one part.
    """
    parts, data, size = [], [], 0
    for doc, text in zip(docs, texts):
        for at in range(0, max(len(text) - n + 1, 0), PIECE):
            part = text[at:at + PIECE + n - 1]
            parts.append((doc, at, len(part)))
            data.append(part)
            size += len(part)
            if size >= PIECE:
                yield np.frombuffer(b"".join(data), np.uint8), parts
                parts, data, size = [], [], 0
    if parts:
        yield np.frombuffer(b"".join(data), np.uint8), parts


def selected(data: np.ndarray, parts: list[tuple[int, int, int]], n: int) -> tuple[np.ndarray, ...]:
    """``(seed, stretch, doc, at, strings)`` of every selected suffix.

    ``seed`` is the hash of its head. ``strings`` neighbouring strings from
    ``at`` on select it, and ``stretch`` is a hash of all that they cover.
    """
    values = BYTE_VALUES[data]
    head = min(HEAD, n)
    seeds = _hashes(values, head) * ODD
    # the place breaks ties, so that the first of equal suffixes is taken
    chosen = _least((seeds & ~LOW) | np.arange(len(seeds), dtype=np.uint64), n - head + 1) & LOW
    sizes = np.array([size for *_, size in parts])
    starts = np.cumsum(sizes) - sizes
    inside = np.zeros(len(chosen) + 1, np.int64)  # strings must not reach into the next part
    np.add.at(inside, starts, 1)
    np.add.at(inside, starts + sizes - n + 1, -1)
    inside = np.cumsum(inside[:-1]) > 0
    chosen = np.where(inside, chosen.astype(np.int64), -1)
    first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    strings = np.diff(np.append(first, len(chosen)))
    keep = chosen[first] >= 0
    first, strings = first[keep], strings[keep]
    whole = _hashes(values, n)
    stretch = (whole[first] * ODD + whole[first + strings - 1]) * ODD + strings.astype(np.uint64)
    part = np.searchsorted(starts, first, "right") - 1
    docs, offsets = (np.array([p[i] for p in parts], np.int64) for i in (0, 1))
    return seeds[chosen[first]], stretch, docs[part], first - starts[part] + offsets[part], strings


def _suffix_rows(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, texts = (c.to_pylist() for c in batch.columns)
            for data, parts in _pieces(docs, texts, n):
                seed, stretch, doc, at, strings = selected(data, parts, n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seed.view(np.int64)), pa.array(stretch.view(np.int64)), pa.array(doc), pa.array(at),
                     pa.array(strings.astype(np.int32))], ["seed", "stretch", "doc", "at", "strings"])
    return run


def _string_rows(n: int):
    """A hash of each string of some stretches, with its place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds, docs, ats, texts = (batch.column(i) for i in range(4))
            sizes = np.array([len(t) for t in texts.to_pylist()])
            if not len(sizes):
                continue
            hashes = _hashes(BYTE_VALUES[np.frombuffer(b"".join(texts.to_pylist()), np.uint8)], n)
            counts = sizes - n + 1
            within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            found = hashes[np.repeat(np.cumsum(sizes) - sizes, counts) + within]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(seeds.to_numpy(), counts)), pa.array(found.view(np.int64)),
                 pa.array(np.repeat(docs.to_numpy(), counts)), pa.array(np.repeat(ats.to_numpy(), counts) + within)],
                ["seed", "string", "doc", "at"])
    return run


def _clean(n: int):
    """What stays of each text once the strings that begin in the given runs are gone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for text, at, strings in zip(*(c.to_pylist() for c in batch.columns[1:])):
                text = text or b""
                gone = np.zeros(len(text) + 1, np.int64)
                if at:
                    np.add.at(gone, at, 1)
                    np.add.at(gone, np.array(at) + strings + n - 1, -1)
                gone = np.cumsum(gone[:-1]) > 0
                sizes.append(len(text))
                removed.append(int(gone.sum()))
                spans.append(int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum()))
                kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes() if at else text)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, pa.int64()) for c in (sizes, removed, spans)],
                 pa.array(kept, pa.binary()), pa.array([sha256(k).hexdigest() for k in kept], pa.string())],
                ["_id", "n_bytes", "n_removed", "n_spans", "text", "sha256"])
    return run


def _union(tables: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)


class SuffixArrays:
    """Levels of suffix arrays; each holds the heads of suffixes and how many suffixes have them."""

    def __init__(self):
        self.levels: list[list[tuple]] = []

    def add(self, suffixes: DataFrame) -> None:
        """Add a batch, and merge every level that is full with it."""
        carry = temporary(suffixes.groupBy("seed").agg(F.count("*").alias("n")), "suffix-array")
        for level in self.levels:
            level.append(carry)
            if len(level) < FANOUT:
                return
            carry = self._merged(level)
            level.clear()
        self.levels.append([carry])

    @staticmethod
    def _merged(arrays: list[tuple]) -> tuple:
        merged = temporary(_union([a for a, _ in arrays]).groupBy("seed").agg(F.sum("n").alias("n")), "suffix-array")
        for _, delete in arrays:
            delete()
        return merged

    def repeated(self) -> DataFrame:
        """The heads that more than one suffix has. All levels are merged for it."""
        arrays = [array for level in self.levels for array in level]
        array, delete = arrays[0] if len(arrays) == 1 else self._merged(arrays)
        found = stored(array.where("n > 1").select("seed"), "repeated-heads")
        delete()
        self.levels = []
        return found


def drop_repeated_strings(docs: DataFrame, min_bytes: int = 100, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``(_id, n_bytes, n_removed, n_spans, text, sha256)``.

    A byte goes if a string of ``min_bytes`` bytes covers it that also starts
    earlier: in a document with a smaller id or further up in the same one.
    Strings may overlap and are judged on the input. ``text`` is the rest as
    UTF-8 bytes, ``sha256`` its digest, and ``n_spans`` counts the gaps. NULL
    text has no bytes. Ids are integers that identify a document; a row without
    one stays whole and removes nothing elsewhere. Rows that share an id count as
    versions of one document: a place that is removed in one is removed in all.
    """
    corpus = docs.select(F.col(id_col).cast("bigint").alias("_id"), F.col(text_col).cast("binary").alias("t"))
    named = corpus.where("_id is not null and t is not null")
    cuts = named.approxQuantile("_id", [i / BATCHES for i in range(1, BATCHES)], 0.05)
    cuts = sorted({int(c) for c in cuts})
    arrays, tables = SuffixArrays(), []
    schema = "seed bigint, stretch bigint, doc bigint, at bigint, strings int"
    for low, high in zip([None, *cuts], [*cuts, None]):
        batch = named if low is None else named.where(F.col("_id") > low)
        batch = batch if high is None else batch.where(F.col("_id") <= high)
        tables.append(temporary(batch.mapInArrow(_suffix_rows(min_bytes), schema), "suffixes"))
        arrays.add(tables[-1][0])

    found = stored(_union([t for t, _ in tables]).join(arrays.repeated(), "seed"), "repeated-suffixes")
    for _, delete in tables:
        delete()
    place = F.struct("doc", "at")
    stretches = stored(found.groupBy("seed", "stretch", "strings").agg(F.min(place).alias("first"),
                                                                       F.max(place).alias("last")), "stretches")
    whole = (found.join(stretches.where("first < last").select("seed", "stretch", "first"), ["seed", "stretch"])
             .where(place > F.col("first")).select("doc", "at", "strings"))

    # Different stretches around equal suffixes may still have strings in common.
    mixed = stretches.groupBy("seed").agg(F.min("stretch").alias("a"), F.max("stretch").alias("b")).where("a < b")
    wanted = (stretches.join(mixed.select("seed"), "seed", "left_semi").groupBy(F.col("first.doc").alias("doc"))
              .agg(F.collect_list(F.struct("seed", "first.at", "strings")).alias("s")))
    cut = (named.join(wanted, F.col("_id") == F.col("doc")).select("doc", "t", F.explode("s").alias("s"))
           .select("s.seed", "doc", "s.at", F.substring("t", F.col("s.at").cast("int") + 1,
                                                        F.col("s.strings") + min_bytes - 1).alias("t")))
    cut = stored(cut.where(F.length("t") >= min_bytes), "mixed-stretches")
    strings = cut.mapInArrow(_string_rows(min_bytes), "seed bigint, string bigint, doc bigint, at bigint")
    earliest = stored(strings.groupBy("seed", "string").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                      .where("first < last").drop("last"), "repeated-strings")
    single = strings.join(earliest, ["seed", "string"]).where(place > F.col("first"))
    gone = whole.unionByName(single.select("doc", "at", F.lit(1).alias("strings")))
    gone = stored(gone.groupBy("doc").agg(F.collect_list("at").alias("at"), F.collect_list("strings").alias("strings")),
                  "removed-strings")
    rows = corpus.join(gone, F.col("_id") == F.col("doc"), "left").select("_id", "t", "at", "strings")
    return rows.mapInArrow(_clean(min_bytes), "_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, "
                                              "text binary, sha256 string")

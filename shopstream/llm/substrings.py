"""Removing passages that an earlier document already has, by seed and extend.

Words are hashed, and every window of ``min_words`` words selects its smallest
run of ``SEED_WORDS`` words as anchor. Anchors that occur in several documents
are seeds. Around each seed the match is extended both ways over its stretch:
the neighbouring windows that selected it. Stretches are compared as a whole
first, so that copies cost one row per stretch; single windows are compared
once for each distinct stretch. Neighbouring matches merge into maximal repeats.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.tables import stored, temporary

SEED_WORDS = 4
ODD = np.uint64(0x9E3779B97F4A7C15)


def _runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of each ``n`` consecutive hashes; along the first axis if there are two."""
    size = len(hashes) - n + 1
    out = np.zeros((size, *hashes.shape[1:]), np.uint64)
    for j in range(n):
        out = (out ^ (out >> np.uint64(29))) * ODD + hashes[j:j + size]
    return out ^ (out >> np.uint64(32))


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def anchors(hashes: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of a text, from its word hashes: where the selected anchor is, and its hash."""
    if len(hashes) < min_words:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    seeds = _runs(hashes, min(SEED_WORDS, min_words))
    view = sliding_window_view(seeds, min_words - min(SEED_WORDS, min_words) + 1)
    at = view.argmin(axis=1) + np.arange(len(view))
    return at, seeds[at]


def _changes(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]]))


def _spread(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Mask of ``size`` positions inside the runs of ``n`` that begin at ``starts``."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + n, size), -1)
    return np.cumsum(edges[:-1]) > 0


def _anchor_rows(min_words: int):
    def run(batches):
        for batch in batches:
            ids, found, places = [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                at, seeds = anchors(_word_hashes((text or b"").split()), min_words)
                first = _changes(at)
                ids.append(np.full(len(first), doc, np.int64))
                found.append(seeds[first])
                places.append(at[first])
            if ids:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(ids)),
                     pa.array(np.concatenate(places).astype(np.int32))], ["seed", "doc", "at"])
    return run


def _stretch_rows(min_words: int):
    """The stretches of a document's seeds: a hash of all their words, and one of each window."""
    def run(batches):
        for batch in batches:
            ids, found, places, sizes, windows = [], [], [], [], []
            for doc, text, seeds in zip(*(c.to_pylist() for c in batch.columns)):
                hashes = _word_hashes((text or b"").split())
                at, _ = anchors(hashes, min_words)
                if not len(at):
                    continue
                each, first = _runs(hashes, min_words), _changes(at)
                size = np.diff(np.append(first, len(at)))
                seeded = np.isin(at[first], seeds)
                windows.append(each[np.repeat(seeded, size)])
                first, size = first[seeded], size[seeded]
                # the first and the last window overlap, so together they hold all words
                ends = np.stack([each[first], each[first + size - 1], size.astype(np.uint64)])
                ids.append(np.full(len(first), doc, np.int64))
                found.append(_runs(ends, len(ends))[0])
                places.append(first)
                sizes.append(size)
            if ids:
                n = np.concatenate(sizes)
                edges = pa.array(np.concatenate([[0], np.cumsum(n)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(ids)),
                     pa.array(np.concatenate(places).astype(np.int32)), pa.array(n.astype(np.int32)),
                     pa.ListArray.from_arrays(edges, pa.array(np.concatenate(windows).view(np.int64)))],
                    ["stretch", "doc", "at", "n", "windows"])
    return run


def _clean(min_words: int):
    """Number of words, number removed, and the words that stay, of each document."""
    def run(batches):
        for batch in batches:
            rows = []
            for row, text, starts in zip(*(c.to_pylist() for c in batch.columns)):
                words = (text or b"").split()
                gone = _spread(np.array(starts or [], np.int64), min_words, len(words))
                kept = b" ".join(w for w, g in zip(words, gone) if not g) if starts else b" ".join(words)
                rows.append((row, len(words), int(gone.sum()), kept, hashlib.sha256(kept).hexdigest()))
            if rows:
                cols = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cols[0], batch.column(0).type), pa.array(cols[1], pa.int64()),
                     pa.array(cols[2], pa.int64()), pa.array(cols[3], pa.binary()).cast(pa.string()),
                     pa.array(cols[4], pa.string())], ["_id", "n_words", "n_removed", "text", "sha256"])
    return run


def drop_repeated_passages(docs: DataFrame, min_words: int = 13, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``(_id, n_words, n_removed, text, sha256)``.

    A word goes if it lies in a window of ``min_words`` words whose exact
    sequence starts in a document with a smaller id. Windows are judged on the
    input. ``text`` is the rest, joined by single spaces, and ``sha256`` its
    digest. NULL text has no words. Ids are integers that identify a document;
    a row without one stays as it is and removes nothing elsewhere. Equal rows
    get equal results. Rows that share an id count as versions of one document:
    a place that is removed in one of them is removed in all.
    """
    corpus = docs.select(F.col(id_col).cast("bigint").alias("_id"), F.col(text_col).cast("binary").alias("t"))
    named = corpus.where("_id is not null")
    seen, delete = temporary(named.mapInArrow(_anchor_rows(min_words), "seed bigint, doc bigint, at int"),
                             "passage-anchors")
    shared = seen.groupBy("seed").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).where("a < b").select("seed")
    seeds = stored(seen.join(shared, "seed", "left_semi").groupBy("doc").agg(F.collect_set("at").alias("at")),
                   "passage-seeds")
    delete()
    around = named.join(seeds, F.col("_id") == F.col("doc")).select("_id", "t", "at")
    stretches = stored(around.mapInArrow(_stretch_rows(min_words),
                                         "stretch bigint, doc bigint, at int, n int, windows array<bigint>"),
                       "passage-stretches")
    distinct = stored(stretches.groupBy("stretch").agg(
        F.min("doc").alias("first"), F.max("doc").alias("last"), F.first("windows").alias("windows")),
        "passage-distinct")

    # In later documents than its first one a stretch goes as a whole. In its first
    # document those of its windows go that an earlier document has in another stretch.
    windows = distinct.select("stretch", "first", F.posexplode("windows").alias("k", "window"))
    earliest = (windows.groupBy("window").agg(F.min("first").alias("a"), F.max("first").alias("b"))
                .where("a < b").select("window", "a"))
    partly = (windows.join(earliest, "window").where("first > a")
              .groupBy("stretch").agg(F.collect_set("k").alias("ks")))
    repeated = (distinct.select("stretch", "first", "last").join(partly, "stretch", "left")
                .where("first < last or ks is not null").select("stretch", "first", "ks"))
    offsets = F.when(F.col("doc") > F.col("first"), F.sequence(F.lit(0), F.col("n") - 1)).otherwise(F.col("ks"))
    gone = (stretches.select("stretch", "doc", "at", "n").join(repeated, "stretch")
            .select("doc", "at", offsets.alias("ks")).where("ks is not null")
            .select("doc", F.transform("ks", lambda k: F.col("at") + k).alias("starts"))
            .groupBy("doc").agg(F.flatten(F.collect_list("starts")).alias("gone")))
    gone = stored(gone, "passage-repeats")
    rows = corpus.join(gone, F.col("_id") == F.col("doc"), "left").select("_id", "t", "gone")
    return rows.mapInArrow(_clean(min_words), "_id bigint, n_words bigint, n_removed bigint, text string, sha256 string")

"""Token-id files: tokenized documents under a Re-Pair grammar, readable at random.

Documents are sorted by id and cut into blocks. In each block, frequent pairs
of neighbouring symbols are replaced by new symbols, round after round. A file
row holds a block: the rules, how many ids each rule expands to, the remaining
symbols, and where each document starts among them. Pairs never cross a
document's end, so any document can be decoded alone.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.tables import stored

BLOCK_IDS = 1 << 20
FIRST_RULE = 1 << 24  # above all ids of a vocabulary
ROUNDS = 10
MIN_PAIRS = 4
LEAST_GAIN = 0.02
SLOTS_LOG2 = 20
ODDS = np.array([0x9E3779B1, 0x85EBCA77], np.uint32)
CACHED_PIECES = 400_000
# Byte-level vocabularies write each byte as one visible character: printable bytes as
# themselves, all others in order from code point 256.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
BLOCK_SCHEMA = ("part int, ahead bigint, doc array<bigint>, n_tokens array<int>, symbols_at array<int>, "
                "left binary, right binary, lengths binary, symbols binary")


class Pieces(dict):
    """The ids of pieces that follow a space; a new piece is encoded when it is looked up."""

    MARKS = ".,;:!?*#%&$"  # a mark after a letter always starts a token

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.tokenize = tokenizer.model.tokenize
        self.tails = {"": b""}

    def __missing__(self, piece: str) -> bytes:
        word = piece.rstrip(self.MARKS)
        if not word.isalpha():
            ids = self.plain(" " + piece)
        elif word == piece:  # a space and letters are one unit, which the model takes without any cutting
            tokens = self.tokenize(f" {word}".encode().decode("latin-1").translate(BYTE_CHARS))
            ids = array("I", [t.id for t in tokens]).tobytes()
        else:
            marks = piece[len(word):]
            if marks not in self.tails:
                self.tails[marks] = self.plain(marks)
            ids = self[word] + self.tails[marks]
        if len(self) < CACHED_PIECES:
            self[piece] = ids
        return ids

    def plain(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


class PieceEncoder:
    """Encodes texts piece by piece and remembers the ids of pieces.

    A byte-level tokenizer never merges across the start of a space that follows
    a visible character. Encoding the pieces between such spaces gives the same
    ids as encoding the text, and most pieces repeat.
    """

    SPACES = re.compile(r" \s")
    BREAKS = re.compile(r"(?<=\S)(?= )")

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.known = Pieces(Tokenizer.from_file(tokenizer_file))

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if self.SPACES.search(text) or text[:1] == " ":
            first, *rest = self.BREAKS.split(text)
            rest = [piece[1:] for piece in rest]
        else:
            first, *rest = text.split(" ")
        return self.known.plain(first) + b"".join(map(self.known.__getitem__, rest))


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> PieceEncoder:
    return PieceEncoder(tokenizer_file)


def compress(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(symbols, symbol ends, left, right)`` of a block whose documents end before ``ends``.

    Each round replaces, among overlapping pairs, the most frequent one, as long
    as rounds still shorten the block. Rule ``r`` is symbol ``FIRST_RULE + r``.
    """
    symbols = ids.astype(np.uint32)
    last = np.zeros(len(symbols), bool)
    last[ends[ends > 0] - 1] = True
    left, right, rules = [], [], 0
    for _ in range(ROUNDS):
        if len(symbols) < 2:
            break
        slots = ((symbols[:-1] * ODDS[0] + symbols[1:]) * ODDS[1] >> np.uint32(32 - SLOTS_LOG2)).astype(np.int64)
        often = np.bincount(slots, minlength=1 << SLOTS_LOG2).astype(np.int32)[slots]  # at least the pair's count
        often[last[:-1]] = 0
        take = often >= MIN_PAIRS
        take[1:] &= often[1:] > often[:-1]
        take[:-1] &= often[:-1] >= often[1:]
        at = np.flatnonzero(take)
        pairs = (symbols[at].astype(np.uint64) << np.uint64(32)) | symbols[at + 1]
        found, which, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        kept = counts >= MIN_PAIRS
        at, which = at[kept[which]], (np.cumsum(kept) - 1)[which[kept[which]]]
        if len(at) < max(LEAST_GAIN * len(symbols), 1):
            break
        left.append((found[kept] >> np.uint64(32)).astype(np.uint32))
        right.append(found[kept].astype(np.uint32))
        symbols[at] = FIRST_RULE + rules + which
        last[at] = last[at + 1]
        rules += int(kept.sum())
        stay = np.ones(len(symbols), bool)
        stay[at + 1] = False
        symbols, last = symbols[stay], last[stay]
    none = np.empty(0, np.uint32)
    return symbols, np.flatnonzero(last) + 1, np.concatenate([none, *left]), np.concatenate([none, *right])


def rule_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many ids each rule expands to. Rules only use earlier ones."""
    lengths = np.zeros(len(left), np.int64)
    while (open_ := np.flatnonzero(lengths == 0)).size:
        size = [np.where(side[open_] < FIRST_RULE, 1, lengths[np.maximum(side[open_], FIRST_RULE) - FIRST_RULE])
                for side in (left, right)]
        lengths[open_] = np.where((size[0] > 0) & (size[1] > 0), size[0] + size[1], 0)
    return lengths


def expand(symbols: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The ids behind a run of symbols."""
    while (made := symbols >= FIRST_RULE).any():
        at = np.flatnonzero(made)
        rule = symbols[at] - FIRST_RULE
        at = at + np.arange(len(at))
        symbols = np.repeat(symbols, 1 + made)
        symbols[at], symbols[at + 1] = left[rule], right[rule]
    return symbols


def read_range(block: dict, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block, counted over its documents, without decoding the rest.

    ``block`` is a file row as a dictionary. Expansion lengths lead to the few
    symbols that hold the range.
    """
    left, right, symbols = (np.frombuffer(block[c], "<u4") for c in ("left", "right", "symbols"))
    lengths = np.frombuffer(block["lengths"], "<u4")
    sizes = np.ones(len(symbols), np.int64)
    made = symbols >= FIRST_RULE
    sizes[made] = lengths[symbols[made] - FIRST_RULE]
    ends = np.cumsum(sizes)
    a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skipped = int(ends[a - 1]) if a else 0
    return expand(symbols[a:b], left, right)[start - skipped:stop - skipped]


def _block(part: int, ahead: int, docs: list[int | None], coded: list[bytes]) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(coded), "<u4")
    sizes = np.array([len(c) // 4 for c in coded])
    symbols, ends, left, right = compress(ids, np.cumsum(sizes))
    raw = [x.astype("<u4").tobytes() for x in (left, right, rule_lengths(left, right), symbols)]
    values = [part, ahead, docs, sizes.tolist(), ends.tolist(), *raw]
    kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()),
             *[pa.binary()] * 4]
    names = [c.split()[0] for c in BLOCK_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)


def write_tokens(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Tokenize ``docs`` in ascending order of id and write the blocks; returns the written table.

    ``end_id`` is appended to every document, so NULL and empty texts have one id.
    Rows without an id come first; rows that share one are ordered by a hash of
    their text. The tokenizer file has to be readable on the executors.
    """
    def run(batches):
        encoder, end = _encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        part, ahead = TaskContext.get().partitionId(), 0
        ids, coded, size = [], [], 0
        for batch in batches:
            for doc, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids.append(doc)
                coded.append(encoder.encode(text or "") + end)
                size += len(coded[-1]) // 4
                if size >= BLOCK_IDS:
                    yield _block(part, ahead, ids, coded)
                    ids, coded, ahead, size = [], [], ahead + size, 0
        if ids:
            yield _block(part, ahead, ids, coded)

    order = ["_id", "_th"]
    rows = docs.select(F.col(id_col).cast("bigint").alias("_id"), F.col(text_col).alias("t"),
                       F.xxhash64(F.col(text_col)).alias("_th"))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("_id", "t")
    return stored(rows.mapInArrow(run, BLOCK_SCHEMA), "token-blocks")


def read_tokens(blocks: DataFrame) -> DataFrame:
    """Decode all documents of written blocks: ``(_id, start, n_tokens, ids)``.

    ``start`` counts the ids of all documents before this one and ``ids`` holds
    little-endian unsigned 32-bit integers.
    """
    def run(batches):
        for batch in batches:
            for block in batch.to_pylist():
                left, right, symbols = (np.frombuffer(block[c], "<u4") for c in ("left", "right", "symbols"))
                sizes = np.array(block["n_tokens"], np.int64)
                ends = np.cumsum(sizes)
                ids = expand(symbols, left, right)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block["doc"], pa.int64()), pa.array(block["offset"] + ends - sizes),
                     pa.array(sizes), pa.array([ids[e - n:e].tobytes() for e, n in zip(ends, sizes)], pa.binary())],
                    ["_id", "start", "n_tokens", "ids"])

    size = F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, x: a + x)
    parts = blocks.groupBy("part").agg(F.sum(size).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    # one row per partition of the writing job, so small at any size of the corpus
    rows = blocks.join(F.broadcast(parts), "part").withColumn("offset", F.col("first") + F.col("ahead"))
    return rows.drop("part", "first", "ahead").mapInArrow(run, "_id bigint, start bigint, n_tokens bigint, ids binary")

"""Merkle manifests and importance resampling on small made-up tables, against their plain definitions."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shopstream.llm import merkle, resample
from shopstream.llm import queries
from tests.llm import brute

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def record(*values) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i:i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def proof(levels: list[list[str]], i: int) -> list[tuple[list[str], list[str]]]:
    steps = []
    for level in levels[:-1]:
        first = i // 3 * 3
        steps.append((level[first:i], level[i + 1:first + 3]))
        i //= 3
    return steps


def plain_manifest(rows: list[tuple]) -> dict[int, tuple]:
    """Rows are (doc_id, source, lang, n_chars, text); half of the texts are checked without their line ends."""
    sources = defaultdict(list)
    for row in sorted(rows):
        sources[row[1]].append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([record(*row) for row in sources[s]]) for s in order}
    top = tree([trees[s][-1][0] for s in order])
    found = {}
    for place, source in enumerate(order):
        for i, row in enumerate(sources[source]):
            steps = proof(trees[source], i) + proof(top, place)
            changed = zlib.crc32(str(row[0]).encode()) % 2 == 0 and row[4] is not None
            node = record(*row[:4], row[4].replace("\n", "")) if changed else record(*row)
            for left, right in steps:
                node = sha(*left, node, *right)
            found[row[0]] = (trees[source][0][i], trees[source][-1][0], top[-1][0],
                             sha(*(d for left, right in steps for d in left + right)), node, node == top[-1][0])
    return found


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with a large source, sources of one row, NULLs and clashing columns; some benchmark texts."""
    rng = random.Random(8)
    words = ["Alpha", "beta", "É", "x1", "the", "of", "a-b", "gamma\n", "\n", "..."]
    text = lambda: " ".join(rng.choice(words) for _ in range(rng.randint(0, 60)))
    rows = [(i, "hot" if i % 3 else f"s{i % 7}", "en", i % 50, text()) for i in range(2500)]
    rows += [(2500, None, None, None, None), (2501, "", "en", 0, ""), (2502, "É", "en", 1, "one\ntwo"),
             (2503, "~", "en", 1, "the of " * 40_000), (2504, None, "de", 3, "the " * 20)]
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs.withColumns({"_id": F.lit("x"), "tree": F.lit(1), "size": F.lit(2), "place": F.lit(0)}).repartition(5).write.parquet(
        f"{path}/documents.parquet")
    items = [(f"b{i}", text()) for i in range(40)] + [("b40", None), ("b41", "É É É")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, rows, items


def test_manifest(spark, folder):
    path, rows, _ = folder
    expected = plain_manifest(rows)
    found = {r[0]: tuple(r[1:]) for r in queries.audited_manifest(spark, path).collect()}
    assert found == expected
    assert {f[-1] for f in found.values()} == {True, False}


def test_manifest_of_few_rows(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    assert merkle.manifest(spark.createDataFrame([], schema), columns).count() == 0
    row = (1, None, None, None, "alone")
    lone = merkle.manifest(spark.createDataFrame([row], schema), columns).first()
    assert lone["leaf"] == lone["subroot"] == lone["root"] == record(*row) and lone["path"] == ""
    twice = merkle.manifest(spark.createDataFrame([row, row], schema), columns).collect()
    assert {r["root"] for r in twice} == {sha(record(*row), record(*row))}


def plain_scores(rows: list[tuple], items: list[tuple]) -> dict[int, tuple]:
    words = lambda text: WORD.findall((text or "").translate(brute.LOWER))
    bucket = lambda word: zlib.crc32(word.encode()) % 10_000
    s = Counter(bucket(w) for row in rows for w in words(row[4]))
    t = Counter(bucket(w) for item in items for w in words(item[1]))
    n_s, n_t = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (n_s + 10_000) / ((s[b] + 1) * (n_t + 10_000))))
    found = {}
    for row in rows:
        gains = [gain(bucket(w)) for w in words(row[4])]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{row[0]}".encode()).hexdigest()[:8], 16)
        found[row[0]] = (len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    fit = sorted((-score, doc) for doc, (n, _, score) in found.items() if n >= 20)
    ranks = {doc: i + 1 for i, (_, doc) in enumerate(fit[:10 * len(fit) // 100])}
    return {doc: (*values, ranks.get(doc)) for doc, values in found.items()}


def test_resampling(spark, folder):
    path, rows, items = folder
    found = {r[0]: tuple(r[1:]) for r in queries.like_benchmark(spark, path).collect()}
    assert found == plain_scores(rows, items)


def test_resampling_of_word_runs_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None), (None, "a"), (3, "a b c"), (3, "a b c")], "doc_id long, text string")
    target = spark.createDataFrame([("b c",)], "text string")
    found = resample.resample(docs, target, percent=100, longest=2, min_words=1).collect()
    assert sorted(r["n_features"] for r in found) == [0, 1, 5, 5, 5]
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3, 4]
    assert resample.resample(docs.limit(0), target).count() == 0
    assert resample.resample(docs, target.limit(0)).count() == 5


def test_radix_ranks_over_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(resample, "ROWS", 50)
    rng = random.Random(2)
    rows = [(rng.choice([None, *range(-9, 9)]), rng.randint(-2**40, 2**40), 1) for _ in range(700)]
    df = spark.createDataFrame(rows, "a long, b long, _part int")
    found = resample.radix_ranks(df.drop("_part"), {"a": True, "b": False}).orderBy("place").collect()
    assert [r["place"] for r in found] == list(range(700))
    assert [(r["a"], r["b"]) for r in found] == sorted(
        ((a, b) for a, b, _ in rows), key=lambda r: (r[0] is not None, -(r[0] or 0), r[1]))

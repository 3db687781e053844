"""Removal of repeated byte strings from made-up texts, against its plain definition."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from shopstream.llm import queries, suffixes


def plain(texts: dict[int, str | None], n: int) -> dict[int, tuple]:
    """Sizes, bytes and runs removed, and the digest of the rest, by the first place of every string."""
    seen, found = set(), {}
    for doc in sorted(texts):
        text = (texts[doc] or "").encode()
        gone = bytearray(len(text))
        for i in range(len(text) - n + 1):
            string = text[i:i + n]
            if string in seen:
                gone[i:i + n] = b"\1" * n
            seen.add(string)
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = len([run for run in gone.split(b"\0") if run])
        found[doc] = (len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return found


def make_texts() -> dict[int, str | None]:
    """Copies, near copies, shared passages, periodic texts, characters of several bytes, and odd cases."""
    rng = random.Random(12)
    text = lambda n: " ".join(rng.choice(["alpha", "É", "be", "gamma.", "ΟΔΟΣ", "of"]) + str(rng.randint(0, 99))
                              for _ in range(n))
    edited = lambda t, n: "".join(rng.choice("xyzÉ") if rng.random() < n else c for c in t)
    texts = [text(rng.randint(1, 90)) for _ in range(30)]
    long, passage = text(200), text(30)
    texts += [long, long, *[edited(long, 0.01) for _ in range(25)], *[text(9) + passage + text(9) for _ in range(9)]]
    texts += ["a" * 500, "a" * 99, "a" * 100, "ab" * 300, passage + passage, passage * 3, long[50:400]]
    texts += ["", None, None, " ", "É" * 50, "É" * 49 + "e" * 3, text(9000), text(20) + long[-300:]]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("n", [100, 37])
def test_repeated_strings(spark, n, monkeypatch):
    monkeypatch.setattr(suffixes, "PIECE", 5000)  # so that long texts are cut
    monkeypatch.setattr(suffixes, "FANOUT", 2)
    texts = make_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, at int").repartition(3)
    rows = suffixes.drop_repeated_strings(docs, n).collect()
    found = {r["_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["sha256"]) for r in rows}
    assert found == plain(texts, n) and len(rows) == len(texts)
    assert all(hashlib.sha256(r["text"]).hexdigest() == r["sha256"] for r in rows)


def test_query_on_a_table(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()
    found = {r[0]: tuple(r[1:]) for r in queries.repeated_strings(spark, sf_small).collect()}
    assert found == plain(dict(map(tuple, docs)), 100)


def test_rows_without_id_and_empty_tables(spark):
    schema = "doc_id long, text string"
    assert suffixes.drop_repeated_strings(spark.createDataFrame([], schema)).count() == 0
    same = "made-up line of text " * 20
    found = suffixes.drop_repeated_strings(spark.createDataFrame([(None, same), (None, same), (4, same[:130])], schema))
    assert found.agg(F.sum("n_removed")).first()[0] == 130 - 21  # only what the document repeats of itself

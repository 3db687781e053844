"""Corpus operators on small made-up documents, against their plain definitions."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopstream.llm import decontaminate, language, lines, mixing, pii, simhash, substrings, tokens
from tests.llm import brute

SCHEMA = "doc_id long, text string, lang string, source string, _id int, gram string"  # the last two names clash


def make_docs() -> dict[int, str | None]:
    """Random texts of few different words, with copies, shared passages and odd cases."""
    rng = random.Random(4)
    word = lambda: rng.choice(["Alpha", "beta", "gamma,", "delta", "É", "straße", "ΟΔΟΣ", "x1", "of", "the"]) + \
        rng.choice(["", "", "s", "ing", str(rng.randint(0, 9))])
    text = lambda n: "".join(word() + rng.choice([" ", " ", " ", "\n", "\t ", "\xa0"]) for _ in range(n))
    texts = [text(rng.randint(1, 120)) for _ in range(60)]
    passage, block = text(40), "\n".join(text(3) for _ in range(5))
    texts += [text(9) + passage + text(5), passage, passage.upper(), text(50) + "\n" + block, block + "\n" + text(3)]
    texts += [texts[0], texts[0], texts[1] + " end", "same " * 40, "a\n" * 9, "", " ", None, None, "...", "one",
              "word" * 30_000, text(20_000)]
    return dict(enumerate(texts))


DOCS = make_docs()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 5}" if i % 7 else None, 1, "g") for i, t in DOCS.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Equal rows, one id with two texts, and rows without an id."""
    text = DOCS[0]
    rows = [(1, text), (1, text), (2, text), (2, DOCS[2]), (None, text), (None, None)]
    return spark.createDataFrame([(i, t, None, None, 1, "g") for i, t in rows], SCHEMA)


def by_id(df, *columns):
    return {r["_id"]: tuple(r[c] for c in columns) for r in df.select("_id", *columns).collect()}


def test_near_duplicates(docs, odd, empty):
    fps = {i: brute.simhash(t) for i, t in DOCS.items()}
    found = by_id(simhash.near_duplicates(docs), "fp", "component_id")
    roots = brute.groups(fps, 3)
    assert {i: (fp % 2 ** 64, c) for i, (fp, c) in found.items()} == {i: (fps[i], roots[i]) for i in DOCS}
    kept = simhash.keep_one_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(roots.values()))
    assert simhash.near_duplicates(odd).count() == 6
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("bits", [1, 3, 5])
def test_links_between_fingerprints(spark, bits):
    rng = np.random.default_rng(bits)
    base = rng.integers(0, 2 ** 63, 20)
    fps = sorted({int(b) ^ sum(1 << int(x) for x in rng.choice(62, n, replace=False)) for b in base for n in range(7)})
    found = simhash.near_fingerprints(spark.createDataFrame([(f,) for f in fps], "fp long"), bits).collect()
    want = {(a, b) for a in fps for b in fps if a < b and (a ^ b).bit_count() <= bits}
    assert sorted(map(tuple, found)) == sorted(want) and want


def test_benchmark_leaks(spark, docs, odd, empty):
    items = {1: DOCS[60][30:260], 2: "beta of", 3: "one", 10: DOCS[61], 11: "", 12: None, 13: "not in here at all"}
    bench = spark.createDataFrame(list(items.items()), "item_id int, text string")
    found = by_id(decontaminate.find_leaks(docs, bench), "n_words", "n_hit", "items")
    assert found == brute.leaks(DOCS, items, 10)
    clean = decontaminate.drop_contaminated(docs, bench)
    assert clean.columns == docs.columns and {r[0] for r in clean.collect()} == {i for i, f in found.items() if not f[1]}
    assert decontaminate.find_leaks(odd, bench).count() == 6
    assert decontaminate.find_leaks(empty, bench).count() == 0
    assert decontaminate.find_leaks(docs, bench.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_repeated_passages(docs, odd, empty):
    found = by_id(substrings.drop_repeated_passages(docs), "n_words", "n_removed", "sha256")
    assert found == brute.passages(DOCS, 13)
    assert sum(n for _, n, _ in found.values()) > 100
    assert substrings.drop_repeated_passages(odd).count() == 6
    assert substrings.drop_repeated_passages(empty).count() == 0


def test_repeated_line_runs(docs, odd, empty):
    found = by_id(lines.drop_repeated_runs(docs), "n_lines", "n_removed", "text")
    assert found == brute.line_runs(DOCS, 3, 50)
    assert found[64][1] >= 3
    assert lines.drop_repeated_runs(odd).count() == 6
    assert lines.drop_repeated_runs(empty).count() == 0


def test_repeated_runs_of_few_lines(spark):
    long = "many words " * 25
    texts = ["a\nb\nc\nd", "one line", "one line", "b\nc", "x\nb\nc\ny", f"{long}\ne", f"f\n{long}\ng", "c\nb"]
    found = by_id(lines.drop_repeated_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")), "text")
    assert [found[i][0] for i in range(8)] == [*texts[:2], "", "", texts[4], texts[5], "f\ng", texts[7]]


def test_source_mix(docs, odd, empty):
    rows = [r.asDict() for r in mixing.mix(docs, F.col("rank") + 1, 1.5, 2.0).collect()]
    again = {r["_id"]: r["repeats"] for r in mixing.mix(docs.repartition(7), F.col("rank") + 1, 1.5, 2.0).collect()}
    assert again == {r["_id"]: r["repeats"] for r in rows} and set(again.values()) <= {0, 1, 2}
    sizes = brute.sizes(DOCS)
    assert {r["_id"]: r["size"] for r in rows} == dict(sizes)
    sources = sorted({r["_source"] for r in rows}, key=lambda s: (s is None, s))
    total = [sum(r["size"] for r in rows if r["_source"] == s) for s in sources]
    want = brute.targets(total, list(range(1, len(sources) + 1)), 1.5, 2.0)
    for source, target in zip(sources, want):
        own = [r for r in rows if r["_source"] == source]
        assert own[0]["target"] == pytest.approx(target)
        assert abs(sum(r["repeats"] * r["size"] for r in own) - target) <= max(r["size"] for r in own) / 2
    assert mixing.mix(odd, F.lit(1)).count() == 6
    assert mixing.mix(empty, F.lit(1)).count() == 0
    taken = mixing.take(docs, mixing.mix(docs, F.lit(1)))
    assert taken.columns == docs.columns


# Made-up personal data; none of it belongs to anyone.
PRIVATE = [
    "mail a.b+c@mail.example.com, or x@y, x@y.z@w.example.org. ip 10.0.0.255 10.0.0.256 1.2.3.4.5 0001.2.3.4",
    "card 4539 1488 0343 6467, 4539-1488-0343-6468 4539148803436467 tel +1 (555) 010-9999 ext, +12 34",
    "🙂 é +49 30 1234567\n8.8.8.8", "a" * 50_000 + "@" + "b." * 3 + "c", "1 " * 30_000, "1.1.1.1 " * 3000, "+" * 500, "", None,
]


def test_fixed_patterns_of_personal_data(spark, odd, empty):
    texts = dict(enumerate(PRIVATE + [t for t in DOCS.values() if t is None or len(t) < 5000]))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = by_id(pii.find_personal_data(docs), "base")
    assert {i: list(map(tuple, base)) for i, (base,) in found.items()} == {i: brute.personal(t) for i, t in texts.items()}
    assert pii.find_personal_data(odd).count() == 6
    assert pii.find_personal_data(empty).count() == 0


def test_context_discovers_identifiers(spark):
    seeds = [(i, f"some words. Telephone: +49 30 12345{i:02d} and more") for i in range(10)]
    new = [(20, "see Telephone: 030/9876543 there"), (21, "page 030/5555555 of it"), (22, "Telephone: none")]
    docs = spark.createDataFrame(seeds + new, "doc_id long, text string")
    found = {r["_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in pii.find_personal_data(docs).collect()}
    assert found[20] == [("phone", 15, 26)] and found[21] == found[22] == []
    assert all(len(found[i]) == 1 for i in range(10))


def test_context_discovers_grouped_digits(spark):
    # Made-up numbers; none of them belongs to anyone.
    texts = [f"some words. Telephone: +49 30 12345{i:02d} and more" for i in range(10)]
    numbers = ["(286) 555-5136", "286 555 5136", "030/9876543"]
    texts += [f"see Telephone: {n} there" for n in numbers] + ["page 286 555 5137 of it", "Telephone: 030/9876543 12 times"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["_id"]: [texts[r["_id"]][s["start"]:s["end"]] for s in r["spans"]] for r in pii.find_personal_data(docs).collect()}
    assert [found[i] for i in range(10, 15)] == [[numbers[0]], [numbers[1]], [numbers[2]], [], [numbers[2]]]


def test_context_is_followed_to_the_end(spark):
    # Made-up numbers. Each label is learnt from the numbers that the label before it gives away.
    labels = ["home", "office", "mobile", "private", "desk"]
    texts = [f"+49 30 12345{i:02d} home" for i in range(6)]
    texts += [f"030/{step}0000{i:02d} {label}" for step in range(4) for label in labels[step:step + 2] for i in range(6)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(len(r["spans"]) == 1 for r in pii.find_personal_data(docs, confidence=0.5).collect())


def test_languages(spark, empty):
    rng = random.Random(1)
    parts = {"aa": "ta ki lo mu", "bb": "schr ung ein äch", "cc": "ción ado qué lla"}
    text = lambda lang: " ".join("".join(rng.choices(parts[lang].split(), k=2)) for _ in range(30))
    train = spark.createDataFrame([(i, text(lang), lang) for i, lang in enumerate(list(parts) * 30)], "doc_id int, text string, lang string")
    model = language.train(train)
    cases = [(i, text(lang), lang) for i, lang in enumerate(list(parts) * 10)]
    cases += [(100, None, "und"), (101, "", "und"), (102, "12 ½ ... !", "und"), (103, text("bb") * 3000, "bb")]
    found = by_id(language.predict(spark.createDataFrame(cases, "doc_id int, text string, lang string"), model), "lang_pred", "score")
    assert all(found[i][0] == lang and 0 <= found[i][1] <= 1 for i, _, lang in cases)
    assert language.keep_identified(train.limit(5), model).count() == 5
    assert language.predict(train, language.train(empty)).where("lang_pred = 'und'").count() == 90


def test_token_files(spark, docs, odd, empty):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    blocks = tokens.write_tokens(docs, file, end_id=2)
    found = by_id(tokens.read_tokens(blocks), "start", "n_tokens", "ids")
    plain, at = Tokenizer.from_file(file), 0
    for i in sorted(DOCS):
        ids = [*plain.encode(DOCS[i] or "", add_special_tokens=False).ids, 2]
        assert found[i][:2] == (at, len(ids))
        assert zlib.crc32(found[i][2]) == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)
    block = max(blocks.collect(), key=lambda b: sum(b["n_tokens"])).asDict()
    whole = tokens.read_range(block, 0, sum(block["n_tokens"]))
    for start, stop in ((0, 1), (5, 5), (17, 300), (len(whole) - 3, len(whole))):
        assert tokens.read_range(block, start, stop).tolist() == whole[start:stop].tolist()
    assert tokens.read_tokens(tokens.write_tokens(odd, file, 2)).count() == 6
    assert tokens.read_tokens(tokens.write_tokens(empty, file, 2)).count() == 0

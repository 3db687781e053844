"""Finding benchmark passages in a corpus by winnowing.

Both sides are cut into words; each window of ``n`` words keeps the smallest
hash of its runs of ``SEED_WORDS`` words. Documents and benchmark are joined
on those fingerprints. Each hit is extended from its run to the whole window and
compared word by word, and neighbouring windows merge into longer spans. Every
shared span of ``n`` words or more is found, and nothing else.

Only column expressions are used. The benchmark side of the joins is small in
practice and Spark broadcasts it once it has measured that; otherwise both
joins shuffle, and hot fingerprints are split as skewed join keys.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.tables import join_key, keyed, let, packed
from shopstream.llm.windows import count_words, fingerprints, shifted

SEED_WORDS = 5
# Words are runs of a-z, 0-9 and all non-ASCII characters, after lower-casing A-Z only.
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANY_CASE_GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """The words of a text, with an empty string before a leading and after a trailing gap."""
    return F.split(F.translate(text, string.ascii_uppercase, string.ascii_lowercase), GAPS)


def _hashed(df: DataFrame, words: Column, keep: list[str]) -> DataFrame:
    return df.select(*keep, F.transform(words, lambda w: F.xxhash64(w)).alias("h"))


def benchmark_windows(benchmark: DataFrame, n: int, item_col: str, text_col: str) -> DataFrame:
    """``(window, len, items)``: each distinct window of the benchmark and the items that have it.

    An item of fewer than ``n`` words, but at least one, is a single window.
    """
    words = F.filter(_words(F.col(text_col)), lambda w: w != "")
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), words.alias("words"))
    items = items.where(F.size("words") > 0).withColumn("len", F.least(F.size("words"), F.lit(n)))
    starts = F.sequence(F.lit(1), F.size("words") - F.col("len") + 1)
    windows = let(F.col("words"), lambda words: F.transform(
        starts, lambda s: F.concat_ws(" ", F.slice(words, s, F.col("len")))))
    return (items.select("item", "len", F.explode(F.array_distinct(windows)).alias("window"))
            .groupBy("window", "len").agg(F.collect_set("item").alias("items")))


def _seeds(windows: DataFrame, n: int) -> DataFrame:
    """Distinct fingerprints ``(len, gram)`` of the benchmark's windows; short windows are hashed whole."""
    rows = _hashed(windows, F.split("window", " "), ["len"])
    full = fingerprints(rows.where(F.col("len") == n), "h", n, min(SEED_WORDS, n), ["len"])
    short = rows.where(F.col("len") < n)
    whole = F.aggregate("h", F.lit(0).cast("bigint"), lambda acc, x: F.xxhash64(acc, x))
    return (full.where("i = 0").select("len", "gram")
            .unionByName(short.select("len", whole.alias("gram"))).distinct())


def find_leaks(docs: DataFrame, benchmark: DataFrame, n: int = 10, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Per document ``(_id, _th, n_words, n_hit, items)``.

    ``n_hit`` counts the document's words inside any occurrence of a benchmark
    window and ``items`` is the sorted list of item ids, as strings, with such
    a window. NULL and empty texts have no words and no hits, and an empty
    benchmark hits nothing. Other columns of either table are ignored.
    """
    corpus = keyed(docs, id_col, text_col)
    windows = benchmark_windows(benchmark, n, item_col, item_text_col)
    short = sorted(r[0] for r in windows.where(F.col("len") < n).select("len").distinct().collect())
    key = ["_id", "_th"]

    hashed = _hashed(corpus, _words(F.col("_text")), key)
    found = fingerprints(hashed, "h", n, min(SEED_WORDS, n), key).select(*key, F.lit(n).alias("len"), "i", "gram")
    if short:  # lengths below n, so at most n - 1 of them
        acc, each = F.lit(0).cast("bigint"), []
        for j in range(max(short)):
            acc = F.xxhash64(acc, F.col(f"h{j}"))
            if j + 1 in short:
                each.append(F.when(F.col(f"h{j}").isNotNull(),
                                   F.struct(F.lit(j + 1).alias("len"), F.col("i"), acc.alias("gram"))))
        whole = shifted(hashed, "h", n, key).select(*key, F.explode(F.array(*each)).alias("s")).where("s is not null")
        found = found.unionByName(whole.select(*key, "s.len", "s.i", "s.gram"))
    hits = (found.join(_seeds(windows, n), ["len", "gram"], "left_semi")
            .groupBy(*key).agg(F.collect_set(F.struct("i", "len")).alias("hits")))

    text_at = let(_words(F.col("_text")), lambda words: F.transform("hits", lambda x: F.struct(
        x["i"].alias("i"), x["len"].alias("len"),
        F.concat_ws(" ", F.slice(words, x["i"] + 1, x["len"])).alias("window"))))
    occurring = (join_key(corpus, hits, "inner").select(*key, F.explode(text_at).alias("o")).select(*key, "o.*")
                 .join(windows, ["window", "len"]))
    per_doc = occurring.groupBy(*key).agg(F.collect_set(F.struct("i", "len")).alias("at"),
                                          F.collect_set("items").alias("sets"))
    positions = F.flatten(F.transform("at", lambda x: F.sequence(x["i"], x["i"] + x["len"] - 1)))
    per_doc = per_doc.select(*key, F.size(F.array_distinct(positions)).cast("bigint").alias("n_hit"),
                             F.array_sort(F.array_distinct(F.flatten("sets"))).alias("items"))
    counts = corpus.select(*key, count_words(F.col("_text"), ANY_CASE_GAPS).alias("n_words"))
    none = F.array().cast("array<string>")
    return join_key(counts, per_doc).select(
        *key, "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", none).alias("items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, n: int = 10, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that hold any window of the benchmark; columns unchanged."""
    leaks = find_leaks(docs, benchmark, n, id_col, text_col).where("n_hit > 0").select("_id", "_th").distinct()
    return join_key(packed(docs, id_col, text_col), leaks, "left_anti").select("_row.*")

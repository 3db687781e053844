"""Removing runs of lines that appeared earlier in the corpus.

Lines are hashed, and every window of ``min_lines`` consecutive lines selects
its smallest line hash as fingerprint. So do shorter windows that have many
words or are a whole document. Fingerprints that occur at more than one place
are the seeds; windows around them are extended and compared by content, and
the later occurrences of a repeated run are deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.tables import join_key, keyed, let, stored
from shopstream.llm.windows import shifted


def drop_repeated_runs(docs: DataFrame, min_lines: int = 3, min_words: int = 50, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``(_id, _th, n_lines, n_removed, text)``.

    A line is removed if it lies in a run of consecutive lines whose exact
    sequence already starts earlier: in a document with a smaller id, or
    further up in the same document. A run has at least ``min_lines`` lines or
    ``min_words`` words, or is a whole document of fewer lines. The first
    occurrence of a run is always kept, so a run that repeats directly after
    itself shrinks to its first copy. NULL text stays NULL with no
    lines; ids that are NULL come before all others. ``text`` is what is left,
    empty if all lines went.
    """
    corpus = keyed(docs, id_col, text_col)
    key = ["_id", "_th"]
    lines = F.split("_text", "\n")
    parts = F.transform(lines, lambda x: F.struct(
        F.xxhash64(x).alias("x"), F.regexp_count(x, F.lit(r"\S+")).alias("words")))
    hashed = corpus.select(*key, F.size(lines).alias("n"), parts.alias("h"))

    def window(size: int) -> Column:
        cols = [F.col(f"h{j}.x") for j in range(size)]
        whole = (F.col("n") == size) & F.lit(size < min_lines)
        words = sum(F.col(f"h{j}.words") for j in range(size))
        return F.when(cols[-1].isNotNull(), F.struct(
            F.lit(size).alias("len"), (F.least(*cols) if size > 1 else cols[0]).alias("seed"),
            F.xxhash64(*cols).alias("run"), whole.alias("whole"),
            (whole | (words >= min_words) | F.lit(size == min_lines)).alias("counts")))

    sizes = F.array_compact(F.array(*[window(size) for size in range(1, min_lines + 1)]))
    every = (shifted(hashed, "h", min_lines, [*key, "n"]).select(*key, "i", F.explode(sizes).alias("w"))
             .select(*key, "i", "w.*"))
    windows = stored(every.where("counts"), "line-runs")

    # The lines of a short document may stand first inside a longer one, where they do not count as a run.
    place = F.struct("_id", "_th", "i")
    short = windows.where("whole").select("run").distinct()
    inside = stored(every.where("not counts").join(short, "run", "left_semi")
                    .groupBy("seed", "run").agg(F.min(place).alias("at")), "short-runs")
    places = windows.select("seed", "run", place.alias("at")).unionByName(inside)
    seeds = places.groupBy("seed").agg(F.min("at").alias("a"), F.max("at").alias("b")).where("a < b").select("seed")
    first = (places.join(seeds, "seed", "left_semi").groupBy("seed", "run")
             .agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first < last")
             .select("seed", "run", "first"))
    later = windows.join(first, ["seed", "run"]).where(place > F.col("first"))
    gone = later.groupBy(*key).agg(F.collect_set(F.struct("i", "len")).alias("at"))
    positions = F.flatten(F.transform("at", lambda x: F.sequence(x["i"], x["i"] + x["len"] - 1)))
    gone = gone.select(*key, F.array_distinct(positions).alias("gone"))

    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
    text = let(lines, lambda all_: F.concat_ws("\n", F.transform(left, lambda i: F.get(all_, i))))
    return join_key(corpus, gone).select(
        *key, F.coalesce(F.size(lines), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("bigint").alias("n_removed"),
        F.when(F.col("gone").isNull(), F.col("_text")).otherwise(text).alias("text"))

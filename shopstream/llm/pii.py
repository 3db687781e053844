"""Personal data: fixed patterns, plus identifiers discovered through their context.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers.
These seeds vote for lexical patterns: the word to the left or to the right
of an entity. Pattern and instance scores are refined on the pattern-instance
graph until nothing new is found, and identifiers that the fixed patterns miss
are added where patterns of high confidence point at them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.tables import join_key, keyed, let, stored

KINDS = ("email", "ip", "card", "phone")
# The patterns start only where a run of their first class starts or where the last match
# ended, and their groups are possessive. This changes no match, but keeps the time linear
# and the regex engine's stack flat on very long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What has to be in a text for a pattern to match at all; cheap to look for.
MARKS = {"email": "@", "phone": "+"}
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
# A word with a digit or an @ in it may be an identifier; brackets, quotes and final stops are left out.
CANDIDATE = r"(?<![^\s(\[<'\"])(?=[^\s0-9@]*+[0-9@])[^\s()\[\]<>'\",;]+(?<![.:!?])"
# Neighbouring groups of digits may be one identifier, such as a national phone number.
GROUPED = r"(?<![^\s\[<'\":=])\(?+[0-9]++(?:[\x20()./-]{1,3}+[0-9]++)++(?![^\s)\]>'\",;.:!?])"
# A group of this many digits is an identifier by itself, and the numbers beside it are not part of it.
LONG_GROUP = r"[0-9](?:[./-]*[0-9]){9}"
# What an identifier of a kind may look like if only its context speaks for it.
LOOSE = {
    "email": r"^[^@\s]+@[^@\s]+$",
    "ip": r"^(?:[0-9]+(?:\.[0-9]+)+|[0-9A-Fa-f]*:[0-9A-Fa-f:.]*:[0-9A-Fa-f:.]*)$",
    "card": r"^(?:[0-9][ -]?){12,19}$",
    "phone": r"^\+?\(?[0-9](?:[\x20()./-]*[0-9]){5,14}$",
}
CONTEXT_CHARS = 48


def _running(lengths: Column) -> Column:
    """Sums of all earlier elements, for each element; in blocks, so that long arrays stay fast."""
    add = lambda a, x: a + x
    total = lambda numbers, start, n: F.aggregate(F.slice(numbers, start + 1, n), F.lit(0), add)
    size = F.greatest(F.ceil(F.sqrt(F.size(lengths).cast("double"))), F.lit(1)).cast("int")
    return let(size, lambda block: let(
        F.transform(F.sequence(F.lit(0), block), lambda b: total(lengths, b * block, block)), lambda sums: let(
            F.transform(F.sequence(F.lit(0), block), lambda b: total(sums, F.lit(0), b)), lambda ahead: F.transform(
                lengths, lambda _, i: F.get(ahead, F.floor(i / block).cast("int"))
                + total(lengths, i - F.pmod(i, block), F.pmod(i, block))))))


def _matches(df: DataFrame, pattern: str, keep: list[str]) -> DataFrame:
    """One row per match of ``pattern`` in ``_text``: ``start, end, value, left, right``; positions in code points."""
    values = F.regexp_extract_all("_text", F.lit(pattern), F.lit(0))

    def place(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]
        n = F.size(values)
        lengths = F.zip_with(F.slice(gaps, F.lit(1), n), values, lambda g, v: F.length(g) + F.length(v))
        before = let(lengths, _running)
        rows = F.arrays_zip(values, F.slice(gaps, F.lit(1), n), F.slice(gaps, F.lit(2), n), before)
        return F.transform(rows, lambda r: F.struct(
            (r["3"] + F.length(r["1"])).alias("start"), r["values"].alias("value"),
            F.right(r["1"], F.lit(CONTEXT_CHARS)).alias("l"), F.left(r["2"], F.lit(CONTEXT_CHARS)).alias("r")))

    parts = F.struct(values.alias("values"), F.split("_text", pattern, -1).alias("gaps"))
    rows = (df.where(F.col("_text").rlike(pattern)).select(*keep, F.explode(let(parts, place)).alias("m"))
            .select(*keep, "m.*"))
    return rows.select(*keep, "start", (F.col("start") + F.length("value")).alias("end"), "value",
                       F.lower(F.regexp_extract("l", r"(\S+)\s*$", 1)).alias("left"),
                       F.lower(F.regexp_extract("r", r"^\s*(\S+)", 1)).alias("right"))


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    n = F.length(digits)
    digit = lambda i: F.substring(digits, i, F.lit(1)).cast("int")
    doubled = lambda d: d * 2 - F.when(d > 4, 9).otherwise(0)
    value = lambda i: F.when((n - i) % 2 == 1, doubled(digit(i))).otherwise(digit(i))
    return F.aggregate(F.sequence(F.lit(1), n), F.lit(0), lambda acc, i: acc + value(i)) % 10 == 0


def _valid(kind: str) -> Column:
    value, digits = F.col("value"), F.regexp_replace("value", "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _discover(mentions: DataFrame, support: int, confidence: float) -> DataFrame:
    """Accepted ``(value, k)``: identifiers and their kinds, from rounds on the graph until one adds nothing.

    A pattern's confidence for a kind is the share of its distinct instances
    that belong to it; patterns need ``support`` such instances. An instance
    takes the kind of its best pattern if that reaches ``confidence``. Pieces of
    grouped digits count as one instance with their ``whole``.
    """
    side = F.explode(F.array(*[F.struct(F.lit(s).alias("side"), F.col(s).alias("word")) for s in ("left", "right")]))
    edges = mentions.select("value", "whole", "kind", side.alias("p")).select("value", "whole", "kind", "p.*").where("word != ''")
    edges = stored(edges.distinct(), "pii-graph")
    loose = reduce(lambda rest, k: F.when(F.col("k") == k, F.col("value").rlike(LOOSE[k])).otherwise(rest),
                   KINDS, F.lit(False))
    known = edges.where("kind is not null").select("value", F.col("kind").alias("k")).distinct()
    totals = stored(edges.groupBy("side", "word").agg(F.count_distinct("whole").alias("n"))
                    .where(F.col("n") >= support), "pii-totals")
    while True:
        votes = (edges.join(known, "value").groupBy("side", "word", "k")
                 .agg(F.count_distinct("whole").alias("hits")).where(F.col("hits") >= support))
        patterns = (votes.join(totals, ["side", "word"]).withColumn("score", F.col("hits") / F.col("n"))
                    .where(F.col("score") >= confidence).select("side", "word", "k", "score"))
        new = (edges.where("kind is null").join(patterns, ["side", "word"]).where(loose)
               .groupBy("value").agg(F.max_by("k", F.struct("score", "k")).alias("k")))
        new = stored(new.join(known, "value", "left_anti"), "pii-new")
        if new.isEmpty():
            break
        known = stored(known.unionByName(new), "pii-known")
    return known.join(edges.where("kind is not null").select("value").distinct(), "value", "left_anti")


def find_personal_data(docs: DataFrame, support: int = 5, confidence: float = 0.6,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``(_id, _th, base, spans)``.

    Both are arrays of ``(start, rank, kind, end)`` in ascending order; ``start``
    and ``end`` count code points and ``rank`` is the kind's place in ``KINDS``.
    ``base`` has what the fixed patterns find and ``spans`` adds discovered
    identifiers, which never overlap those or lie inside each other. NULL and empty texts have none.
    """
    corpus, key = keyed(docs, id_col, text_col), ["_id", "_th"]
    some = corpus.where(F.col("_text").rlike("[0-9@]"))
    found = []
    for kind in KINDS:
        marked = some.where(F.contains("_text", F.lit(MARKS[kind]))) if kind in MARKS else some
        found.append(_matches(marked, PATTERNS[kind], key).where(_valid(kind)).withColumn("kind", F.lit(kind)))
    found.append(_matches(some, CANDIDATE, key).withColumn("kind", F.lit(None).cast("string")))
    grouped = _matches(some, GROUPED, key).where(~F.col("value").rlike(LONG_GROUP) & (
        F.col("value").rlike(LOOSE["phone"]) | F.col("value").rlike(LOOSE["card"])))
    found.append(grouped.withColumn("kind", F.lit(None).cast("string")))
    mentions = stored(reduce(DataFrame.unionByName, found).distinct(), "pii-mentions")

    # Candidates that touch a span of the fixed patterns are part of it, not new.
    by_start = Window.partitionBy(*key).orderBy("start", F.desc("end"))
    earlier = by_start.rowsBetween(Window.unboundedPreceding, -1)
    base_end, base_start = (F.when(F.col("kind").isNotNull(), F.col(c)) for c in ("end", "start"))
    apart = F.coalesce(F.max(base_end).over(earlier) <= F.col("start"), F.lit(True))
    clear = F.coalesce(F.min(base_start).over(by_start.rowsBetween(1, Window.unboundedFollowing)) >= F.col("end"),
                       F.lit(True))
    mentions = mentions.withColumn("free", apart & clear).where(F.col("free") | F.col("kind").isNotNull())
    group = F.when(F.col("kind").isNull(), F.struct("end", "start", "value"))
    widest = F.max(group).over(earlier)
    mentions = mentions.withColumn("whole", F.when(
        F.col("kind").isNull() & (widest["end"] >= F.col("end")), widest["value"]).otherwise(F.col("value")))
    mentions = stored(mentions, "pii-instances")
    accepted = _discover(mentions, support, confidence)
    more = mentions.where("kind is null").drop("kind").join(accepted, "value").withColumnRenamed("k", "kind")
    more = (more.withColumn("inside", F.coalesce(F.max("end").over(earlier) >= F.col("end"), F.lit(False)))
            .where("not inside"))
    base = mentions.where("kind is not null")
    rank = reduce(lambda rest, k: F.when(F.col("kind") == k, KINDS.index(k)).otherwise(rest), KINDS, F.lit(9))
    span = F.struct("start", rank.alias("rank"), "kind", "end")
    spans = (base.select(*key, span.alias("s"), F.lit(True).alias("fixed"))
             .unionByName(more.select(*key, span.alias("s"), F.lit(False).alias("fixed")))
             .groupBy(*key).agg(F.array_sort(F.collect_set(F.when(F.col("fixed"), F.col("s")))).alias("base"),
                                F.array_sort(F.collect_set("s")).alias("spans")))
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    return join_key(corpus.select(*key), spans).select(
        *key, F.coalesce("base", none).alias("base"), F.coalesce("spans", none).alias("spans"))

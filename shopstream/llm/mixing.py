"""Mixing sources to target weights with capped water-filling.

The mix has a total size that is shared among the sources by weight. A source
that would need more than ``max_epochs`` passes over its documents is clamped
there and its excess goes to the others by weight, until no source is above
its cap. Documents are then taken as often as their source's share asks: all
of them for whole passes, and a seeded choice for the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.tables import join_key, packed, stored
from shopstream.llm.windows import count_words

GAPS = r"[\x20\x09-\x0D]+"
BUCKETS = 4096


def fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``sources(source, source_size, weight)``.

    Each round clamps the sources whose share exceeds ``max_epochs`` times
    their size and shares out what is left. Only the two sums of a round come
    to the driver. A total beyond all caps leaves every source at its cap.
    """
    cap = F.col("source_size") * max_epochs
    level = 0.0
    while True:
        open_ = cap > F.col("weight") * level
        left, weight = sources.select(F.sum(F.when(~open_, cap)), F.sum(F.when(open_, F.col("weight")))).first()
        rise = (total - (left or 0.0)) / weight if weight else level
        if not weight or rise <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(cap, F.col("weight") * level).cast("double"))
        level = rise


def mix(docs: DataFrame, weights: Column, total_share: float = 1.5, max_epochs: float = 2.0,
        seed: int = 17, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Per row of ``docs``: ``(_id, _th, size, _source, source_size, target, repeats)``.

    ``weights`` is an expression over the distinct sources, which come with
    ``source``, ``source_size`` and ``rank`` (from 0, by code point, NULL last).
    ``repeats`` tells how often the mix takes the document; no row is taken
    more than ``max_epochs`` times, rounded up. The words taken from a source differ
    from its target by at most half of one document. NULL is a source of its
    own. The choice depends on ``seed`` and the rows only, so reruns agree; rows
    that are equal in id and text may be taken differently.
    """
    draw = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    sized = stored(docs.select(F.col(id_col).alias("_id"), F.xxhash64(F.col(text_col)).alias("_th"),
                               F.col(source_col).alias("_source"), count_words(F.col(text_col), GAPS).alias("size"),
                               draw.alias("draw")), "mix-sizes")
    bucket = F.pmod(F.shiftright("draw", 40), F.lit(BUCKETS))
    sized = sized.withColumns({"bucket": bucket, "null_source": F.col("_source").isNull(),
                               "_source": F.coalesce("_source", F.lit(""))})
    source = ["null_source", "_source"]
    buckets = stored(sized.groupBy(*source, "bucket").agg(F.sum("size").alias("words")), "mix-buckets")
    sizes = buckets.groupBy(*source).agg(F.sum("words").alias("source_size"))
    # one row per source, not per document, passes through this ranking
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(*source)) - 1)
    shares = stored(ranked.withColumn("weight", weights.cast("double")), "mix-sources")
    total = (shares.agg(F.sum("source_size")).first()[0] or 0) * total_share
    plan = fill(shares, total, max_epochs)
    passes = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = (plan.withColumn("whole", F.floor(passes))
            .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")))

    # The rest of a pass takes documents in the order of their draw. Buckets of draws
    # before the cut are taken whole, so only one bucket per source has to be sorted.
    so_far = Window.partitionBy(*source).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    cut = (buckets.withColumn("before", F.coalesce(F.sum("words").over(so_far), F.lit(0)))
           .join(plan, source)
           .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest")))
           .select(*source, F.col("bucket").alias("cut"), "before"))
    plan = plan.join(cut, source, "left")
    rows = sized.join(plan, source)
    edge = rows.where(F.col("bucket") == F.col("cut"))
    order = Window.partitionBy(*source).orderBy("draw", "_id", "_th", "size")
    ahead = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    edge = edge.withColumn("more", F.col("before") + ahead + F.col("size") / 2 <= F.col("rest"))
    sure = (rows.where(F.col("cut").isNull() | (F.col("bucket") != F.col("cut")))
            .withColumn("more", F.coalesce(F.col("bucket") < F.col("cut"), F.lit(False))))
    name = F.when(~F.col("null_source"), F.col("_source"))
    return sure.unionByName(edge).select(
        "_id", "_th", "size", name.alias("_source"), "source_size", "target",
        (F.col("whole") + F.col("more").cast("int")).cast("int").alias("repeats"))


def take(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` as often as ``mixed``, made from them by :func:`mix`, takes them; columns unchanged.

    Rows that are equal in id and text are each taken as often as the luckiest of them.
    """
    times = mixed.groupBy("_id", "_th").agg(F.max("repeats").alias("_times")).where("_times > 0")
    rows = join_key(packed(docs, id_col, text_col), times, "inner")
    return rows.select("_row", F.explode(F.sequence(F.lit(1), F.col("_times")))).select("_row.*")

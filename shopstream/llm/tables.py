"""Reading input tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.session import new_run_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` under ``folder``, which may be in any store that Spark reads."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@contextmanager
def _dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query inside as soon as that query has ended."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage: the result survives lost executors and is not
    computed again by each of its readers. The shuffles behind it are of no
    more use then, and their files go at once.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    with _dropping_shuffles(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def temporary(df: DataFrame, name: str) -> tuple[DataFrame, Callable[[], None]]:
    """Like :func:`stored`, for a table that is not read to the end; the second value deletes its files.

    Delete it only after all that is computed from it has been stored.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    with _dropping_shuffles(spark):
        df.write.parquet(path)

    def delete() -> None:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

    return spark.read.schema(df.schema).parquet(path), delete


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only ``(_id, _th, _text)``: the id, a hash of the text, and the text itself."""
    text = F.col(text_col)
    return docs.select(F.col(id_col).alias("_id"), F.xxhash64(text).alias("_th"), text.alias("_text"))


def packed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(_id, _th, _row)``: the key of :func:`keyed` and the whole row, whatever its columns are called.

    ``select("_row.*")`` restores the row.
    """
    return docs.select(F.col(id_col).alias("_id"), F.xxhash64(F.col(text_col)).alias("_th"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))


def join_key(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join two frames on ``(_id, _th)`` and keep one copy of the key."""
    right = right.withColumnsRenamed({"_id": "_rid", "_th": "_rth"})
    on = left["_id"].eqNullSafe(right["_rid"]) & (left["_th"] == right["_rth"])
    joined = left.join(right, on, how)
    return joined if how in ("left_semi", "left_anti") else joined.drop("_rid", "_rth")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row.

    A column used inside a lambda function may be computed again for every
    element; the parameter of a lambda function never is.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))

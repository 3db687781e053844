"""Message-broker (Kafka) sources and sinks.

Spark's Kafka connector (``spark-sql-kafka``) must be on the classpath for
:func:`read_kafka` and :func:`write_kafka`; both say so clearly when it is
not. The sub-order feed as stored (``msg_offset, msg_partition, msg_time,
payload``) is exactly what a subscription delivers, so
:func:`topic_messages` gives the same view over a stored copy of the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

KAFKA_FORMAT = "kafka"


class BrokerUnavailable(RuntimeError):
    """The Kafka connector is not installed in this Spark deployment."""


def _connector_missing(err: Exception) -> bool:
    text = str(err)
    return "kafka" in text.lower() and ("DATA_SOURCE_NOT_FOUND" in text or "Failed to find data source" in text)


def read_kafka(spark: SparkSession, servers: str, topic: str, starting_offsets: str | None = None,
               stream: bool = True) -> DataFrame:
    """Subscribe to ``topic``; returns ``msg_partition, msg_offset, msg_time, payload``.

    ``starting_offsets`` is ``"earliest"``, ``"latest"`` or Spark's JSON form
    ``{"topic": {"0": 42, ...}}`` for chosen offsets per partition. By default a
    stream starts at the latest and a batch read, which cannot, at the earliest.
    """
    starting_offsets = starting_offsets or ("latest" if stream else "earliest")
    reader = spark.readStream if stream else spark.read
    try:
        raw = (reader.format(KAFKA_FORMAT).option("kafka.bootstrap.servers", servers)
               .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    except AnalysisException as err:
        if _connector_missing(err):
            raise BrokerUnavailable("the spark-sql-kafka connector is not on the classpath") from err
        raise
    return raw.select(F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
                      F.col("timestamp").alias("msg_time"), F.col("value").cast("string").alias("payload"))


def as_messages(df: DataFrame, fmt: str = "json") -> DataFrame:
    """Encode each row as one unkeyed text message: a ``value`` column (JSON or CSV text)."""
    packed = F.struct(*[F.col(c) for c in df.columns])
    value = F.to_json(packed) if fmt == "json" else F.to_csv(packed)
    return df.select(F.lit(None).cast("string").alias("key"), value.alias("value"))


def write_kafka(messages: DataFrame, servers: str, topic: str, checkpoint: str | None = None):
    """Publish a ``value`` (and optional ``key``) frame to ``topic``.

    A streaming frame needs ``checkpoint`` and returns the started query; a
    batch frame is written at once.
    """
    try:
        if messages.isStreaming:
            return (messages.writeStream.format(KAFKA_FORMAT).option("kafka.bootstrap.servers", servers)
                    .option("topic", topic).option("checkpointLocation", checkpoint).start())
        (messages.write.format(KAFKA_FORMAT).option("kafka.bootstrap.servers", servers)
         .option("topic", topic).save())
        return None
    except Exception as err:
        if _connector_missing(err):
            raise BrokerUnavailable("the spark-sql-kafka connector is not on the classpath") from err
        raise


def topic_messages(stored: DataFrame, starting_offsets: dict[int, int] | str = "earliest") -> DataFrame:
    """Messages of a stored topic copy from chosen starting offsets.

    ``starting_offsets`` is ``"earliest"`` (everything) or a map from
    partition to its first offset; partitions not named start at the
    beginning. Rows keep ``msg_partition, msg_offset, msg_time, payload``.
    """
    df = stored.select("msg_partition", "msg_offset", "msg_time", "payload")
    if starting_offsets == "earliest":
        return df
    if starting_offsets == "latest":
        return df.limit(0)
    start = F.create_map(*[x for p, o in starting_offsets.items() for x in (F.lit(p), F.lit(o))])
    return df.where(F.col("msg_offset") >= F.coalesce(start[F.col("msg_partition")], F.lit(0)))

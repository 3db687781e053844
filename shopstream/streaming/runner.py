"""Reading feeds as streams and running streaming queries to completion.

A feed folder holds Parquet files that arrive over time; the file source
reads them oldest first, ``max_files_per_trigger`` per micro-batch. Every
query checkpoints its offsets and state under a checkpoint folder, so a
stopped query restarts where it left off; sinks are written so that a
replayed micro-batch leaves the same output (see :mod:`.sinks`).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shopstream.sources.tables import SCHEMAS


def read_feed_stream(spark: SparkSession, folder: str, name: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of feed ``name`` under ``folder`` with its declared schema."""
    reader = (spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*.parquet"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{name}")


def read_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the lines of text files that arrive in ``folder``, in column ``value``."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder)


@dataclass
class StreamRun:
    """Progress of one or more finished streaming queries."""

    progress: dict[str, list[dict]] = field(default_factory=dict)

    def dropped_late_rows(self) -> list[tuple[str, int, int, int]]:
        """``(query, batch, input rows, rows dropped by the watermark)`` per micro-batch."""
        out = []
        for name, batches in self.progress.items():
            for p in batches:
                dropped = sum(op.get("numRowsDroppedByWatermark", 0) for op in p.get("stateOperators", []))
                out.append((name, int(p["batchId"]), int(p.get("numInputRows", 0)), int(dropped)))
        return out


def start(writer: DataStreamWriter, name: str, checkpoint: str, until_caught_up: bool = True,
          every: str | None = None) -> StreamingQuery:
    """Start a query with its checkpoint; ``until_caught_up`` processes what is available and stops.

    Otherwise the query runs on, with a micro-batch ``every`` such interval ("1
    second"), or as soon as there is input.
    """
    writer = writer.queryName(name).option("checkpointLocation", checkpoint)
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    elif every:
        writer = writer.trigger(processingTime=every)
    return writer.start()


def await_all(queries: dict[str, StreamingQuery]) -> StreamRun:
    """Wait for queries started with ``until_caught_up`` and collect their progress."""
    run = StreamRun()
    for name, q in queries.items():
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {name} failed: {q.exception()}")
        run.progress[name] = [p if isinstance(p, dict) else p.json for p in q.recentProgress]
    return run

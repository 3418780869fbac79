"""Structured Streaming form of report matching.

Reports arrive as a stream in ``seq`` order. Every micro-batch is handed to
``process_report_batch``: it drops replays, quarantines unusable embeddings,
registers the batch in its own registry partition, searches each new report
against everything registered before it, and writes the batch's matches to its
own partition. State lives in the registry table, not in Spark's keyed state:
each report must see the whole opposite side, which keyed state would collapse
onto one key, and a watermark would wrongly evict old reports.

Spark replays an unfinished batch with the same id and the same input after a
restart, and the batch overwrites only its own partitions, so a restart from the
checkpoint gives the same final rows with no gaps or duplicates. One writer and
one checkpoint per registry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from snoutline.operators.registry import ReportStore, process_report_batch
from snoutline.sources.tables import SCHEMAS


def report_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None, glob: str = "*.parquet"
) -> DataFrame:
    """Reports landing as Parquet files in ``folder`` (those matching ``glob``), as a stream."""
    reader = spark.readStream.schema(SCHEMAS["reports"]).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start_report_matching(
    reports: DataFrame,
    store: ReportStore,
    checkpoint: str,
    k: int = 5,
    threshold: float = 0.7,
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the search-then-register stream over a streaming reports DataFrame."""
    spark = reports.sparkSession

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        process_report_batch(spark, batch, int(batch_id), store, k=k, threshold=threshold)

    writer = reports.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def emitted_matches(spark: SparkSession, store: ReportStore) -> DataFrame:
    """All match rows emitted so far: ``query_report_id, rank, match_report_id, similarity``."""
    return store.matches(spark).select("query_report_id", "rank", "match_report_id", "similarity")

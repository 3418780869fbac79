"""Turn a crawl into a training corpus: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the session, the documents the stage before it kept and the folder of the
other tables, and returns documents with the same columns (the last adds ``shard`` and ``slot``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snoutline.llm import decontamination, mixing, ngram_join, quality_classifier, resharding
from snoutline.llm.common import read
from snoutline.session import new_work_dir


def accept_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop junk and toxic documents."""
    return quality_classifier.accepted(docs, read(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return ngram_join.one_per_class(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that quote the benchmark."""
    return decontamination.drop_contaminated(docs, read(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents from each source by its weight, some of them twice."""
    return mixing.mix(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Spread the documents, until now stored by source, over shards of equal bytes, each in the order in which they are stored."""
    stored = docs.withColumn("stored_at", F.struct("_metadata.file_name", "_metadata.row_index"))
    return resharding.place(resharding.by_source(stored), "stored_in", order="stored_at").drop("stored_in", "stored_at")


STAGES = [
    ("accept_quality", accept_quality),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_benchmark_text", drop_benchmark_text),
    ("mix_sources", mix_sources),
    ("shard", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is stored before the next stage reads it."""
    docs = read(spark, folder, "documents")
    work = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs

"""Lost and found reports: routing, validation and unit embeddings.

A report is routed to the ``lost`` side only when its status is exactly
``lost``; every other status, null included, is a ``found`` report. Each side
searches the other. A report takes part in matching only when its embedding can
be searched: not null, of the expected dimension and all finite.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from snoutline.functions.columns import all_finite, l2_norm, scale_to_unit

EMBEDDING_DIM = 1280
LOST, FOUND = "lost", "found"


def side_of(status: str | Column) -> Column:
    status = F.col(status) if isinstance(status, str) else status
    return F.when(status == F.lit(LOST), F.lit(LOST)).otherwise(F.lit(FOUND))


def other_side(side: str | Column) -> Column:
    side = F.col(side) if isinstance(side, str) else side
    return F.when(side == F.lit(LOST), F.lit(FOUND)).otherwise(F.lit(LOST))


def distinct_reports(reports: DataFrame) -> DataFrame:
    """One row per report_id; replayed submissions are exact copies."""
    return reports.dropDuplicates(["report_id"])


def route_by_status(reports: DataFrame) -> DataFrame:
    """``report_id, status, side, search_side`` per distinct report."""
    return distinct_reports(reports.select("report_id", "status")).select(
        "report_id", "status", side_of("status").alias("side"), other_side(side_of("status")).alias("search_side")
    )


def embedding_problem(embedding: str | Column, dim: int = EMBEDDING_DIM) -> Column:
    """Why an embedding cannot be searched, or null when it can."""
    e = F.col(embedding) if isinstance(embedding, str) else embedding
    return (
        F.when(e.isNull(), F.lit("null_embedding"))
        .when(F.size(e) != F.lit(dim), F.lit("wrong_dimension"))
        .when(~F.coalesce(all_finite(e), F.lit(False)), F.lit("non_finite"))
    )


def check_reports(reports: DataFrame, dim: int = EMBEDDING_DIM, observation: Observation | None = None) -> DataFrame:
    """Distinct reports with ``reason``: why the embedding cannot be searched, or null.

    The counts per reason are attached as an observed metric (to
    ``observation`` when given, else under the name ``report_quarantine``), so a
    job reads them from its first action without another pass.
    """
    return distinct_reports(reports).withColumn("reason", embedding_problem("embedding", dim)).observe(
        observation if observation is not None else "report_quarantine",
        F.count(F.when(F.col("reason") == "null_embedding", 1)).alias("null_embedding"),
        F.count(F.when(F.col("reason") == "wrong_dimension", 1)).alias("wrong_dimension"),
        F.count(F.when(F.col("reason") == "non_finite", 1)).alias("non_finite"),
        F.count(F.lit(1)).alias("reports"),
    )


def split_reports(
    reports: DataFrame, dim: int = EMBEDDING_DIM, observation: Observation | None = None
) -> tuple[DataFrame, DataFrame]:
    """Distinct reports split into (searchable, quarantined with ``reason``); see ``check_reports``."""
    flagged = check_reports(reports, dim, observation)
    good = flagged.where(F.col("reason").isNull()).drop("reason")
    bad = flagged.where(F.col("reason").isNotNull())
    return good, bad


def quarantine_bad_reports(reports: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """``report_id, reason`` for every distinct report whose embedding cannot be searched."""
    _, bad = split_reports(reports.select("report_id", "embedding"), dim)
    return bad.select("report_id", "reason")


def normalize_embeddings(valid: DataFrame) -> DataFrame:
    """Add ``norm`` and replace ``embedding`` by the unit vector (double); zero stays zero."""
    return valid.withColumn("norm", l2_norm("embedding")).withColumn("embedding", scale_to_unit("embedding"))


def searchable_reports(reports: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Distinct, valid reports with ``side`` and a unit ``embedding``."""
    good, _ = split_reports(reports, dim)
    return normalize_embeddings(good).withColumn("side", side_of("status"))

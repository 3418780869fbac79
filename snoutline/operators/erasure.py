"""Remove what reporters submitted when they ask for it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snoutline.operators.registry import ReportStore
from snoutline.session import work_root
from snoutline.sources.versions import VersionedTable

#: What stays of an erased report, so that others keep their ordinals and file names.
KEPT_COLUMNS = ("report_id", "seq", "ordinal", "batch_id", "side", "cell")


def _email(column: str) -> Column:
    return F.nullif(F.lower(F.trim(column)), F.lit(""))


def _digits(column: str) -> Column:
    return F.nullif(F.regexp_replace(column, "[^0-9]", ""), F.lit(""))


def reports_to_erase(registry: DataFrame, requests: DataFrame) -> DataFrame:
    """``report_id, batch_id, image_path, original_path`` of the reports that share an email or a phone number with a request.

    Emails are compared without case and outer spaces, phone numbers by their digits; nothing equals an empty contact.
    """
    found = [
        registry.withColumn("contact", key(name)).join(requests.select(key(name).alias("contact")).distinct(), "contact", "left_semi")
        for name, key in (("email", _email), ("phone", _digits))
    ]
    return found[0].unionByName(found[1]).select("report_id", "batch_id", "image_path", "original_path").distinct()


def _rewrite(spark: SparkSession, table: VersionedTable, touched: DataFrame, change) -> None:
    """Write the parts anew that hold a batch of ``touched`` rows; other files stay as they are."""
    batches = [r.batch_id for r in touched.select("batch_id").distinct().collect()]
    old = [p for p in table.parts(spark) if any(p.first <= b <= p.last for b in batches)]
    if old:
        new = table.write_parts(spark, change(table.read(spark, old)), [(p.first, p.last) for p in old], final=True)
        table.replace(spark, old, new)


def erase_reporters(spark: SparkSession, store: ReportStore, requests: DataFrame) -> int:
    """Erase the reports of everyone in ``requests`` (``email``, ``phone``) from the store; returns how many.

    An erased report keeps its id, side, order and ordinal only. Its matches and its photo go, unless another report has
    the same photo. The registry changes last: a run that stops earlier finds the same reports again. Replays of an erased
    report are dropped like those of any other. The replaced files are deleted if this process wrote them; otherwise
    ``VersionedTable.drop_replaced`` names them.
    """
    work_root(spark)
    registry = store.registry(spark)
    erased = reports_to_erase(registry, requests).checkpoint()
    count = erased.count()
    if not count:
        return 0
    ids = erased.select("report_id")
    of_erased = lambda rows, name: rows.join(ids.withColumnRenamed("report_id", name), name, "left_semi")
    without = lambda rows, name: rows.join(ids.withColumnRenamed("report_id", name), name, "left_anti")

    matches = store.matches(spark)
    touched = of_erased(matches, "query_report_id").unionByName(of_erased(matches, "match_report_id"))
    _rewrite(spark, store.found, touched, lambda rows: without(without(rows, "query_report_id"), "match_report_id"))

    # A photo is stored under the name it was sent with, or under the report's own after registries were merged.
    photo_names = lambda rows: rows.select(F.explode(F.array("image_path", "original_path")).alias("path")).where("path IS NOT NULL")
    gone = photo_names(erased).distinct().join(photo_names(without(registry, "report_id")), "path", "left_anti")
    touched = store.photos.read(spark).select("path", "batch_id").join(gone, "path", "left_semi")
    _rewrite(spark, store.photos, touched, lambda rows: rows.join(gone, "path", "left_anti"))

    def blank(rows: DataFrame) -> DataFrame:
        flagged = rows.join(ids.withColumn("_erased", F.lit(True)), "report_id", "left")
        return flagged.select(*(c if c in KEPT_COLUMNS else F.when(F.col("_erased").isNull(), F.col(c)).alias(c) for c in rows.columns))

    _rewrite(spark, store.reports, erased, blank)
    for table in (store.found, store.photos, store.reports):
        table.drop_replaced(spark)
    return count

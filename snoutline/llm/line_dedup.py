"""Delete passages that occur earlier in the corpus, by winnowing over line hashes.

Texts are sequences of lines. A fingerprint is the hash of the lines that make up the next
``GRAM`` words or more. Of all fingerprints that begin within ``PASSAGE - GRAM`` words of a line,
the smallest is kept. So two copies of any run of whole lines with ``PASSAGE`` words keep
a common fingerprint, and texts without a fingerprint that occurs again need no closer look. In the others
the shortest runs of ``GRAM`` words that start and that end with each line are looked up: together they cover every longer
run, whichever texts hold it, and all but the first occurrence of each are deleted.
Everything runs in DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snoutline.llm.common import read, settle

#: Repeated runs of so many words are always found.
PASSAGE = 50
#: Repeated runs of fewer words are never deleted.
GRAM = 25
_BLANKS = " \t\n\x0b\f\r"


def _lines(docs: DataFrame) -> DataFrame:
    """The non-blank lines of each distinct row: ``rank`` (nulls last), ``text_key``, ``line`` (its index), ``at`` (words before it), ``hash``, ``words``."""
    trimmed = F.transform(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(_BLANKS)))
    rows = docs.where("text is not null").select(
        F.coalesce("doc_id", F.lit(2**63 - 1)).alias("rank"), F.xxhash64("text").alias("text_key"), F.posexplode(trimmed).alias("line", "content")
    )
    rows = rows.where("content <> ''").select(
        "rank", "text_key", "line", F.xxhash64("content").alias("hash"), F.size(F.split("content", r"[\x20\x09-\x0D]+")).cast("long").alias("words")
    )
    rows = rows.dropDuplicates(["rank", "text_key", "line"])
    before = Window.partitionBy("rank", "text_key").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("at", F.coalesce(F.sum("words").over(before), F.lit(0)).cast("long"))


def _fingerprints(lines: DataFrame) -> DataFrame:
    """The winnowed fingerprints of each text."""
    text = Window.partitionBy("rank", "text_key").orderBy("at")
    gram = text.rangeBetween(0, GRAM - 1)
    rows = lines.select(
        "*",
        F.xxhash64(F.collect_list("hash").over(gram)).alias("gram"),
        (F.max(F.col("at") + F.col("words")).over(gram) - F.col("at") >= GRAM).alias("whole"),
    )
    own = F.when(F.col("whole"), F.struct("gram", (-F.col("at")).alias("last")))
    least = rows.withColumn("own", own).withColumn("least", F.min("own").over(text.rangeBetween(0, PASSAGE - GRAM)))
    # A fingerprint is kept if it is the smallest for any of the lines from which it can be reached.
    chosen = F.array_contains(F.collect_set("least").over(text.rangeBetween(-(PASSAGE - GRAM), 0)), F.col("own"))
    return least.withColumn("chosen", F.col("whole") & chosen).where("chosen").select("rank", "text_key", "gram")


def _runs(lines: DataFrame) -> DataFrame:
    """The shortest runs of ``GRAM`` words or more that start and that end with each line: ``gram`` (their hash), ``at``, and the lines ``head`` to ``tail``."""
    text = Window.partitionBy("rank", "text_key")
    # A run that is the shortest from its first or to its last line is so wherever it occurs.
    sides = (text.orderBy("at").rangeBetween(0, GRAM - 1), text.orderBy("end").rangeBetween(1 - GRAM, 0))
    runs = [
        F.struct(
            F.xxhash64(F.collect_list("hash").over(side)).alias("gram"),
            F.min("at").over(side).alias("at"),
            F.max("end").over(side).alias("end"),
            F.min("line").over(side).alias("head"),
            F.max("line").over(side).alias("tail"),
        )
        for side in sides
    ]
    ends = lines.withColumn("end", F.col("at") + F.col("words"))
    found = ends.select("rank", "text_key", F.array(*runs).alias("runs")).select("rank", "text_key", F.inline(F.array_distinct("runs")))
    return found.where(F.col("end") - F.col("at") >= GRAM).drop("end")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``rank``, ``text_key`` and the indexes ``gone`` of the lines to delete, for each row that has any."""
    text = ["rank", "text_key"]
    lines = settle(_lines(docs))
    prints = settle(_fingerprints(lines))
    again = prints.groupBy("gram").count().where("count > 1")
    runs = settle(_runs(lines.join(prints.join(again, "gram", "left_semi").select(text).distinct(), text, "left_semi")))
    place = F.struct(*text, "at")
    first = runs.groupBy("gram").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last").drop("last")
    later = runs.join(first, "gram").where(place != F.col("first"))
    gone = later.select(*text, F.explode(F.sequence("head", "tail")).alias("line")).distinct()
    # Blank lines within a run are not among the lines.
    return gone.join(lines, [*text, "line"], "left_semi").groupBy(text).agg(F.collect_set("line").alias("gone"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with later copies of passages deleted from ``text``, and the number of deleted lines in ``n_removed``.

    Earlier means a smaller ``doc_id`` (null last), or further up in the same text. Passages are runs of whole lines,
    compared without outer blanks; blank lines do not interrupt them and stay. Null texts stay null. A column ``n_removed`` of ``docs`` is replaced.
    """
    found = repeated_lines(docs).select(F.col("rank").alias("_rank"), F.col("text_key").alias("_key"), F.col("gone").alias("_gone"))
    joined = docs.join(found, (F.coalesce(docs.doc_id, F.lit(2**63 - 1)) == found["_rank"]) & (F.xxhash64(docs.text) == found["_key"]), "left")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains("_gone", i)), "\n")
    return joined.withColumns(
        {"text": F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept), "n_removed": F.coalesce(F.size("_gone"), F.lit(0)).cast("long")}
    ).drop("_rank", "_key", "_gone")


def drop_repeated_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return drop_repeated_lines(read(spark, folder, "documents").select("doc_id", "text"))

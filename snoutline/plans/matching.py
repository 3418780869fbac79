"""Report matching jobs over a folder of input tables.

Each job takes ``(spark, folder)`` where ``folder`` holds ``reports.parquet``.
The SQL constants state the same results in plain SQL over a ``reports`` view;
the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snoutline.functions.columns import l2_norm
from snoutline.operators import reports as rep
from snoutline.operators.erasure import erase_reporters
from snoutline.operators.matching import (
    answer_reports,
    approx_match_reports,
    enrich_matches,
    group_reports,
    opposite_side_top_k,
    unmatched_reports,
)
from snoutline.operators.photo_checks import check_report_photos
from snoutline.operators.registry import ReportStore, process_report_batch, register_report_batch, unit_registry
from snoutline.session import new_work_dir
from snoutline.sources.tables import read_table

K = 5
#: Rows in a full registry file, about half a gigabyte.
ROWS_PER_FILE = 100_000
THRESHOLD = 0.7


def _searchable(spark: SparkSession, folder: str) -> DataFrame:
    return rep.searchable_reports(read_table(spark, folder, "reports"))


def run_matching_batch(spark: SparkSession, folder: str, k: int = K, threshold: float = THRESHOLD) -> ReportStore:
    """Match and register the whole reports table as one batch in a fresh store."""
    store = ReportStore(new_work_dir(spark, "report-store"))
    process_report_batch(spark, read_table(spark, folder, "reports"), 0, store, k=k, threshold=threshold)
    return store


def match_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every report's top 5 earlier opposite-side reports above 0.7, with contacts; reports are registered."""
    store = run_matching_batch(spark, folder)
    return store.matches(spark).drop("batch_id")


def register_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """The registry built from the reports table: side, ordinal, image names, unit embedding."""
    store = ReportStore(new_work_dir(spark, "report-store"))
    register_report_batch(spark, read_table(spark, folder, "reports"), 0, store)
    return stored_registry(store, spark)


def stored_registry(store: ReportStore, spark: SparkSession) -> DataFrame:
    """The registry as other systems read it: unit embeddings, without batches."""
    return unit_registry(store.registry(spark)).select(
        "report_id", "seq", "side", "ordinal", "original_path", "bounded_path", "name", "email", "phone", "embedding"
    )


def compact_registry(spark: SparkSession, store: ReportStore, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Merge the registry's small files, delete those they replace, and return the registry."""
    store.compact(spark, rows_per_file)
    store.reports.drop_replaced(spark)
    return stored_registry(store, spark)


def erase_reporters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Register and match all reports, store their photos, then erase everyone who asked for it; return what is left."""
    store = run_matching_batch(spark, folder)
    photos = read_table(spark, folder, "report_photos").select("path", "length", "content", F.lit(0).cast("long").alias("batch_id"))
    store.photos.put(spark, photos, 0)
    erase_reporters(spark, store, read_table(spark, folder, "erasure_requests"))
    return stored_registry(store, spark).select(
        "report_id", "side", "ordinal", F.col("original_path").isNull().alias("erased"), "name", "email", "phone", "original_path", "bounded_path", "embedding"
    )


def knn_cosine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact cosine top 5 from every valid lost report to all valid found reports."""
    good, _ = rep.split_reports(read_table(spark, folder, "reports"))
    valid = good.withColumn("norm", l2_norm("embedding")).withColumn("side", rep.side_of("status"))
    lost = valid.where(F.col("side") == rep.LOST)
    pairs = opposite_side_top_k(lost, valid, k=K, arrival=False, norm="norm")
    return pairs.select("query_report_id", "rank", "match_report_id", "similarity")


def approx_match_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate point-in-time matches: random-projection candidates, exact scores."""
    return approx_match_reports(_searchable(spark, folder), k=K, threshold=THRESHOLD)


def enrich_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    """The cosine neighbour pairs with the match's contact details and a 2-place score."""
    return enrich_matches(knn_cosine_job(spark, folder), read_table(spark, folder, "reports"))


def unmatched_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Valid reports that got no match above the threshold."""
    matches = match_reports_job(spark, folder)
    return unmatched_reports(_searchable(spark, folder), matches)


def answer_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """The answer each sender sees: ranked matches with contacts and photos, or the text for no match."""
    store = run_matching_batch(spark, folder)
    return answer_reports(store.registry(spark), store.matches(spark), read_table(spark, folder, "report_photos"))


def group_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reports that probably show the same animal, gathered by their match links."""
    store = run_matching_batch(spark, folder)
    return group_reports(store.registry(spark), store.matches(spark))


def check_report_photos_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reports with a missing, damaged or wrongly sized photo, and photos without a report."""
    return check_report_photos(read_table(spark, folder, "reports"), read_table(spark, folder, "report_photos"))


def normalize_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Unit embeddings and norms of every valid report."""
    return _searchable(spark, folder).select("report_id", "norm", "embedding")


def route_by_status_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each report's own side and the side it searches."""
    return rep.route_by_status(read_table(spark, folder, "reports"))


def quarantine_bad_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reports whose embedding cannot be searched, with one reason each."""
    return rep.quarantine_bad_reports(read_table(spark, folder, "reports"))


# Plain-SQL statements of the same results, over a ``reports`` view.

VALID_REPORTS_SQL = """
SELECT report_id, seq, status, name, email, phone, image_path,
       CASE WHEN status = 'lost' THEN 'lost' ELSE 'found' END AS side,
       sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) AS norm,
       embedding
FROM (SELECT DISTINCT ON (report_id) * FROM reports)
WHERE embedding IS NOT NULL AND len(embedding) = 1280
  AND list_bool_and(list_transform(embedding, lambda x: isfinite(x)))
"""

UNIT_REPORTS_SQL = f"""
SELECT * REPLACE (
  CASE WHEN norm > 0 THEN list_transform(embedding, lambda x: x::DOUBLE / norm)
       ELSE list_transform(embedding, lambda x: 0::DOUBLE) END AS embedding)
FROM ({VALID_REPORTS_SQL})
"""

POINT_IN_TIME_MATCHES_SQL = f"""
WITH u AS ({UNIT_REPORTS_SQL}),
pairs AS (
  SELECT q.report_id AS query_report_id, c.report_id AS match_report_id,
         list_dot_product(q.embedding, c.embedding) AS similarity
  FROM u q JOIN u c ON q.side <> c.side AND c.seq < q.seq
),
ranked AS (
  SELECT *, (row_number() OVER (PARTITION BY query_report_id
                                ORDER BY similarity DESC, match_report_id) - 1)::INTEGER AS rank
  FROM pairs
)
SELECT r.query_report_id, r.rank, r.match_report_id, r.similarity, c.name, c.email, c.phone, c.image_path
FROM ranked r JOIN u c ON c.report_id = r.match_report_id
WHERE r.rank < 5 AND r.similarity > 0.7
"""

LOST_TO_FOUND_NEIGHBOURS_SQL = f"""
WITH u AS ({UNIT_REPORTS_SQL}),
pairs AS (
  SELECT q.report_id AS query_report_id, c.report_id AS match_report_id,
         list_dot_product(q.embedding, c.embedding) AS similarity
  FROM u q JOIN u c ON q.side = 'lost' AND c.side = 'found'
),
ranked AS (
  SELECT *, (row_number() OVER (PARTITION BY query_report_id
                                ORDER BY similarity DESC, match_report_id) - 1)::INTEGER AS rank
  FROM pairs
)
SELECT query_report_id, rank, match_report_id, similarity FROM ranked WHERE rank < 5
"""

ENRICHED_NEIGHBOURS_SQL = f"""
WITH n AS ({LOST_TO_FOUND_NEIGHBOURS_SQL}),
c AS (SELECT DISTINCT ON (report_id) * FROM reports)
SELECT n.query_report_id, n.rank, n.match_report_id, printf('%.2f', n.similarity)::DOUBLE AS score,
       c.name, c.email, c.phone, c.image_path
FROM n JOIN c ON c.report_id = n.match_report_id
"""

UNMATCHED_REPORTS_SQL = f"""
WITH v AS ({VALID_REPORTS_SQL}), m AS ({POINT_IN_TIME_MATCHES_SQL})
SELECT report_id, side, 'No Matching Dogs Found' AS response
FROM v WHERE report_id NOT IN (SELECT query_report_id FROM m)
"""

UNIT_EMBEDDINGS_SQL = f"SELECT report_id, norm, embedding FROM ({UNIT_REPORTS_SQL})"

REPORT_ROUTES_SQL = """
SELECT report_id, status,
       CASE WHEN status = 'lost' THEN 'lost' ELSE 'found' END AS side,
       CASE WHEN status = 'lost' THEN 'found' ELSE 'lost' END AS search_side
FROM (SELECT DISTINCT ON (report_id) * FROM reports)
"""

BAD_REPORTS_SQL = """
SELECT report_id,
       CASE WHEN embedding IS NULL THEN 'null_embedding'
            WHEN len(embedding) <> 1280 THEN 'wrong_dimension'
            ELSE 'non_finite' END AS reason
FROM (SELECT DISTINCT ON (report_id) * FROM reports)
WHERE embedding IS NULL OR len(embedding) <> 1280
   OR NOT list_bool_and(list_transform(embedding, lambda x: isfinite(x)))
"""

REGISTRY_SQL = f"""
WITH u AS ({UNIT_REPORTS_SQL})
SELECT report_id, seq, side, ordinal,
       side || '_' || ordinal || '_original.jpg' AS original_path,
       side || '_' || ordinal || '_bounded.jpg' AS bounded_path,
       name, email, phone, embedding
FROM (SELECT *, (row_number() OVER (PARTITION BY side ORDER BY seq, report_id) - 1)::BIGINT AS ordinal FROM u)
"""

ERASED_REGISTRY_SQL = f"""
WITH r AS ({REGISTRY_SQL}),
e AS (SELECT DISTINCT lower(trim(email)) AS email FROM erasure_requests WHERE trim(email) <> ''),
p AS (SELECT DISTINCT regexp_replace(phone, '[^0-9]', '', 'g') AS phone FROM erasure_requests
      WHERE regexp_replace(phone, '[^0-9]', '', 'g') <> ''),
f AS (SELECT *, coalesce(lower(trim(email)) IN (SELECT email FROM e), false)
             OR coalesce(regexp_replace(phone, '[^0-9]', '', 'g') IN (SELECT phone FROM p), false) AS erased FROM r)
SELECT report_id, side, ordinal, erased,
       CASE WHEN NOT erased THEN name END AS name, CASE WHEN NOT erased THEN email END AS email,
       CASE WHEN NOT erased THEN phone END AS phone, CASE WHEN NOT erased THEN original_path END AS original_path,
       CASE WHEN NOT erased THEN bounded_path END AS bounded_path, CASE WHEN NOT erased THEN embedding END AS embedding
FROM f
"""

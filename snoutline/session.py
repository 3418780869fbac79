"""Session helpers: the shared work folder and sensible settings for the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings the jobs are tuned for. Adaptive execution coalesces small shuffle
#: partitions and splits skewed join partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "snoutline") -> SparkSession:
    """A local session for tests and single-machine runs (UI off, work folder under /tmp)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "16g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    work_root(spark)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is ``spark.checkpoint.dir`` when the cluster names one. A local session
    without one gets a fresh temporary folder; a cluster session without one is
    an error, because executors need a folder they can all reach.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(conf)
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="snoutline-")
        spark.conf.set("spark.checkpoint.dir", folder)
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def _session_with(spark: SparkSession, name: str, value: str) -> SparkSession:
    """A session with the settings of ``spark``, except for one."""
    session = spark.newSession()
    for key, old in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, old)
    session.conf.set(name, value)
    return session


def small_files_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` that reads very many small files in few tasks.

    Spark counts 4 MB for opening a file, so a task would get only a handful of small ones.
    """
    return _session_with(spark, "spark.sql.files.openCostInBytes", "64k")


def small_scans_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` whose tasks read at most 16 MB of a table."""
    return _session_with(spark, "spark.sql.files.maxPartitionBytes", "16m")


#: Bytes that a join side may have to be broadcast on a known count.
BROADCAST_BYTES = 64 << 20


def small_side(df, known_rows: int | None, row_bytes: int = 200):
    """Mark ``df`` for broadcast only when its row count is known and it has at most 64 MB, at ``row_bytes`` a row.

    Otherwise the join strategy is left to adaptive execution, which broadcasts
    a side only after measuring it at run time and shuffles both sides beyond that.
    """
    from pyspark.sql import functions as F

    if known_rows is not None and known_rows * row_bytes <= BROADCAST_BYTES:
        return F.broadcast(df)
    return df


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers, once per application.

    Jobs that run Python in tasks (Arrow batches of pixels, vectors or files)
    pickle functions of this package by reference, so workers must be able to
    import it. The package's source files are zipped in memory, written under
    the work root (a folder every executor can reach) and added with
    ``addPyFile``, the same mechanism as ``--py-files``. A local session whose
    workers already see the package (same folder or ``PYTHONPATH``) skips this.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import io
    import os
    import zipfile

    import snoutline
    from snoutline.sources.files import filesystem_for

    package_dir = os.path.dirname(os.path.abspath(snoutline.__file__))
    parent = os.path.dirname(package_dir)
    if sc.master.startswith("local"):
        # Local workers start in this process's folder with its PYTHONPATH; when the
        # package is importable from there, shipping a copy only slows every task.
        visible = [os.getcwd(), *os.environ.get("PYTHONPATH", "").split(os.pathsep)]
        if any(p and os.path.abspath(p) == parent for p in visible):
            _SHIPPED.add(app)
            return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, names in os.walk(package_dir):
            for name in sorted(names):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, parent))
    target = f"{new_work_dir(spark, 'package')}/snoutline.zip"
    fs, path = filesystem_for(target)
    fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with fs.open_output_stream(path) as out:
        out.write(buffer.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(app)

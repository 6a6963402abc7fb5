"""Versioned Parquet outputs: ledger versions, manifests and reports.

Parquet tables cannot be updated in place, so every job that changes the
ledger writes a complete new version into its own folder and readers take the
newest folder that carries Spark's ``_SUCCESS`` marker. A failed write never
leaves a half-visible version behind. One writer per ledger is assumed.
Users with a table format that supports ``MERGE`` can apply the changed rows
that the merge jobs return instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import SCHEMAS


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    """True when anything exists at ``path``."""
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` if it does not exist (so a stream can watch it while empty)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        fs.mkdirs(jpath)


def committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completely written table."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` and return it read back from there.

    An existing complete table at ``path`` is left as it is, so re-running a
    job with the same run id is a no-op. Reading back cuts the lineage, so
    later stages do not recompute the job.
    """
    spark = df.sparkSession
    if not committed(spark, path):
        # Ledger versions are mostly hexadecimal hashes, which zstd halves and snappy keeps.
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def versions(spark: SparkSession, base: str) -> list[str]:
    """Committed version folders under ``base``, oldest first by name."""
    fs, jpath = _fs(spark, base)
    if not fs.exists(jpath):
        return []
    names = sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())
    return [f"{base.rstrip('/')}/{n}" for n in names if committed(spark, f"{base.rstrip('/')}/{n}")]


def latest_ledger(spark: SparkSession, base: str) -> DataFrame | None:
    """The newest committed ledger version under ``base``, or None."""
    found = versions(spark, base)
    if not found:
        return None
    return spark.read.schema(SCHEMAS["ledger"]).parquet(found[-1])


def batch_dir(base: str, batch_id: int) -> str:
    """Folder of one micro-batch's output under ``base``."""
    return f"{base.rstrip('/')}/{batch_id:012d}"


def latest_before(spark: SparkSession, base: str, batch_id: int) -> str | None:
    """The newest committed micro-batch folder under ``base`` older than ``batch_id``."""
    found = [p for p in versions(spark, base) if int(p.rsplit("/", 1)[1]) < batch_id]
    return found[-1] if found else None

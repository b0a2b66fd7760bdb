"""Writers for produced tables and snapshot folders."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_DATABASE = "railcast"


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def tables_root(spark: SparkSession) -> str:
    """Folder for table data: under the session's warehouse folder."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/railcast_tables"


def materialize_table(
    df: DataFrame, name: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Persist ``df`` as the table ``database.name`` and return the stored
    table; a later call replaces the table.

    Each call writes a new version folder and only then points the table
    name at it, in one step where the columns are as before, so a failed write
    never damages the previous version (old version folders are kept, never
    deleted here).  Later layers read the stored
    table, so a lost executor recomputes from it rather than from the whole
    upstream lineage.
    """
    spark = df.sparkSession
    ensure_database(spark, database)
    location = f"{tables_root(spark)}/{database}/{name}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(location)
    qualified = f"`{database}`.`{name}`"
    stored = spark.read.parquet(location).schema
    if spark.catalog.tableExists(f"{database}.{name}") and spark.table(qualified).schema == stored:
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
        spark.catalog.refreshTable(qualified)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{location}'")
    return spark.table(qualified)


def write_run_partitions(df: DataFrame, root: str, partition_col: str = "run_id") -> None:
    """Write rows into ``root`` partitioned by ``partition_col``.

    Dynamic partition overwrite replaces exactly the partitions present in
    ``df`` and leaves every other run untouched, so rewriting a run is
    idempotent.  Rows are first rebalanced by run, which gives each run few
    files and still spreads a large one over several tasks.
    """
    (
        df.hint("rebalance", F.col(partition_col))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(root)
    )


def register_external_table(
    spark: SparkSession, database: str, name: str, path: str, schema_ddl: str | None = None
) -> DataFrame:
    """Expose Parquet files at ``path`` as ``database.name`` without copying.

    Registration is idempotent: the namespace and the table are created only
    if absent, and the table points at the files in place.
    """
    ensure_database(spark, database)
    columns = f"({schema_ddl}) " if schema_ddl else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` {columns}"
        f"USING parquet LOCATION '{path}'"
    )
    return spark.table(f"`{database}`.`{name}`")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(conf)


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what ``path`` holds; none where it does not exist."""
    p, fs = _fs(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(p)] if fs.exists(p) else []


def input_fingerprint(spark: SparkSession, path: str, *params) -> str:
    """Identity of the files under ``path`` (names, sizes, modification
    times) and of ``params``: a result stored under this key is valid as
    long as the inputs are unchanged."""
    p, fs = _fs(spark, path)
    entries = []
    files = fs.listFiles(p, True)
    while files.hasNext():
        st = files.next()
        entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    text = "\n".join(sorted(entries) + [repr(x) for x in params])
    return hashlib.sha1(text.encode()).hexdigest()[:20]


def store_once(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The Parquet data stored at ``path`` if present; otherwise ``build()``,
    stored once at ``path`` and read back.  Never refreshes.

    The data is first written to a fresh sibling folder and then renamed
    into place, so ``path`` never holds a partial result; a stop before the
    rename leaves only that sibling, and the next call builds anew.
    """
    if not path_exists(spark, path):
        staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex}"
        build().write.mode("errorifexists").parquet(staging)
        src, fs = _fs(spark, staging)
        dst, _ = _fs(spark, path)
        if not fs.exists(dst):
            parent = dst.getParent()
            if parent is not None:
                fs.mkdirs(parent)
            if not fs.rename(src, dst):
                raise RuntimeError(f"could not move the stored result into {path}")
    return spark.read.parquet(path)

"""Readers for the landed Parquet tables.

Every landed table lives at ``{root}/{name}.parquet``.  Readers that the
jobs depend on declare their schema, so a drifting file fails or reads NULL
rather than silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railcast import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with the schema stored in its files."""
    return spark.read.parquet(table_path(root, name))


def read_station_file(spark: SparkSession, root: str) -> DataFrame:
    """The uploaded station list under its declared schema.

    Coordinates stay the stored seven-place decimals; reading them under a
    double schema would reinterpret the unscaled integers.
    """
    return spark.read.schema(schemas.STATION_FILE).parquet(
        table_path(root, "station_file")
    )


def stations_from_file(station_file: DataFrame) -> DataFrame:
    """Project the station file to the stations table: doubles equal to the
    stored decimals, nothing dropped or deduplicated."""
    return station_file.select(
        F.col("station_id").cast(T.LongType()).alias("station_id"),
        F.col("name").cast(T.StringType()).alias("name"),
        F.col("latitude").cast(T.DoubleType()).alias("latitude"),
        F.col("longitude").cast(T.DoubleType()).alias("longitude"),
    )


def read_weather_history(spark: SparkSession, path: str) -> DataFrame:
    """Weather snapshots under the fixed twelve-column schema.

    ``path`` is either a run-partitioned history folder (``run_id=…``
    sub-folders, so a filter on ``run_id`` prunes to that run's files) or a
    flat Parquet file or folder that carries ``run_id`` as a column.  Columns
    are matched by name, whatever their stored order; a column missing from a
    file reads as NULL.
    """
    df = spark.read.schema(schemas.WEATHER_SNAPSHOT).parquet(path)
    return df.select(*[F.col(f.name) for f in schemas.WEATHER_SNAPSHOT.fields])


def read_quake_history(spark: SparkSession, path: str) -> DataFrame:
    """Raw report snapshots; columns are the union of those in the files.

    Snapshot runs may carry different report columns (the leaf set depends
    on the reports of the run), so the schema is merged from the Parquet
    footers.  All report leaves are text, so merging never meets a type
    conflict.
    """
    return spark.read.option("mergeSchema", "true").parquet(path)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind ``df`` to a declared schema by column name: columns in the
    declared order and types, a missing column as NULL, extra columns
    dropped.  Binding by name keeps drifting producers from mislabelling
    columns."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f"`{f.name}`") if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )

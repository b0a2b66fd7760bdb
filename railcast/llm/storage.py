"""Intermediate tables in the session's shared checkpoint folder.

Operators cut long lineages by writing a table and reading it back: a lost
executor then costs a re-read, not a recomputation.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from railcast.session import checkpoint_dir


def new_folder(spark: SparkSession, label: str) -> str:
    """Path of a folder, not yet made, that every executor can reach."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid4().hex}"


class Stored:
    """A table written once; ``read`` gives it back and ``drop`` removes it."""

    def __init__(self, table: DataFrame, label: str, partition_by: str | None = None) -> None:
        self._spark = table.sparkSession
        self._schema = table.schema
        self.path = new_folder(self._spark, label)
        writer = table.write.partitionBy(partition_by) if partition_by else table.write
        writer.parquet(self.path)

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self.path)

    def drop(self) -> None:
        """Delete the folder that this object wrote."""
        jvm, conf = self._spark._jvm, self._spark._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(conf).delete(path, True)


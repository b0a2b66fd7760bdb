"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.llm.contamination import drop_contaminated
from railcast.llm.line_dedup import drop_shared_lines
from railcast.llm.mixing import mix
from railcast.llm.near_dedup import drop_near_duplicates
from railcast.llm.quality import with_quality
from railcast.llm.storage import Stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return with_quality(docs).where("quality.kept").select(*docs.columns)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without lines that at least two others share.

    Those that lose all their words, such as further copies of a text, are left
    out; those that had none before stay.
    """
    has_words = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return drop_shared_lines(docs).where((F.col("n_dropped") == 0) | has_words).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that benchmark passages do not fill to a twentieth."""
    return drop_contaminated(docs, spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The training mix: documents repeated or left out to meet the targets."""
    return mix(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_shared_lines),
    ("near dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in ``root``."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = Stored(stage(spark, docs, root), name.replace(" ", "-")).read()
    return docs

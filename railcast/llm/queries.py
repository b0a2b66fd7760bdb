"""The operators applied to a folder of landed tables.

Each function takes ``(spark, root)``, reads whole tables and returns a digest
of what its operator did to every row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.llm import contamination, licenses, line_dedup, mixing, near_dedup, ngram_join, periodic_runs as runs, quality, suffix_dedup, token_alignment, token_counts, toxicity, warc
from railcast.llm.storage import new_folder


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _sha256(text: str) -> Column:
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    judged = quality.with_quality(_table(spark, root, "documents"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judged.select("doc_id", *(F.col("quality")[name].alias(name) for name in names))


def shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that each document loses because other documents have them too."""
    kept = line_dedup.drop_shared_lines(_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items."""
    found = contamination.find_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"),
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixing.copies(_table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", taken)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, over shingles of two words."""
    groups = near_dedup.near_groups(_table(spark, root, "documents"), width=2)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives in the shared folder and read them back."""
    manifest = warc.archive_pages(_table(spark, root, "pages"), new_folder(spark, "archives"))
    return warc.read_archives(manifest).select(
        warc.page_of(F.col("record_id")).cast("bigint").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.page_of(F.col("refers_to")).cast("bigint").alias("refers_to"),
    )


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels.

    A hash of the id holds out the last third: neither its labels nor its
    texts are learned from.
    """
    documents = _table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = _table(spark, root, "labels").where(~held_out).select("doc_id", "toxic")
    model = toxicity.train(documents.where(~held_out), labels)
    return toxicity.score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licences that every document names or quotes."""
    found = licenses.find_licenses(_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "licenses", "best_license", "best_score")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document under the 32k-piece vocabulary in the folder
    that TOKENIZER_DIR names."""
    pieces = token_counts.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counts.count_tokens(_table(spark, root, "documents").select("doc_id", "text"), pieces)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Bytes that each document loses because an earlier document has them."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint")
    cut = suffix_dedup.drop_repeated_passages(documents.withColumn("n_bytes", size))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Periodic runs of words in every document of ``doc_id`` and ``text``."""
    listed = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    best = F.col("strongest")
    return runs.find_runs(documents).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        best["start"].alias("start"),
        best["length"].alias("length"),
        best["period"].alias("period"),
        F.expr("strongest.length * 1000 div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(listed, lambda line: F.concat(line, F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        _sha256("collapsed").alias("collapsed_sha256"),
    )


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies in the folder that TOKENIZER_DIR names
    lie over each other in every document."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = token_alignment.align_tokens(_table(spark, root, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(_sha256("groups"))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group of similar documents of every document, over shingles of five words."""
    return ngram_join.similar_groups(_table(spark, root, "documents"))

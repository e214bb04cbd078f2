"""Prepare a text corpus for training, from raw documents to packed token sequences.

Each stage takes the documents that the one before it kept and returns those
that it keeps, with all their columns, whatever their names; the last returns
packed sequences' pieces.  ``run`` writes what each stage returns, so a later
stage never repeats an earlier one.

Null and empty texts are scored like a text without content.  Where they pass,
they stay: they have no lines, copies or passages.  A row without a doc_id is
judged by its text alone.  Repeated rows share their fate.  An empty table stays
empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnpulse.llm.decontamination import find_passages
from txnpulse.llm.line_duplicates import remove_repeated_lines
from txnpulse.llm.near_duplicates import group_near_duplicates
from txnpulse.llm.packing import pack_texts
from txnpulse.llm.quality_classifier import KEPT_FROM, fit_network, quality_labels, score_texts
from txnpulse.llm.shared_tables import written
from txnpulse.llm.token_ids import vocabulary_path


def _own(docs: DataFrame, name: str) -> str:
    """A plain name for a column of docs that clashes with nothing a stage adds."""
    return name if name in ("doc_id", "text") else f"own_column_{docs.columns.index(name)}"


def _apart(docs: DataFrame) -> DataFrame:
    """Docs with every column but ``doc_id`` and ``text`` renamed."""
    return docs.toDF(*(_own(docs, name) for name in docs.columns))


def _restored(kept: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of docs under their own names again."""
    return kept.select(*(F.col(_own(docs, name)).alias(name) for name in docs.columns))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality network rejects."""
    labelled = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scored = score_texts(_apart(docs), fit_network(labelled, quality_labels(spark, sf_dir)))
    return _restored(scored.where(F.col("score") >= KEPT_FROM), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that an earlier document or line already has; texts of which nothing is left go."""
    left = remove_repeated_lines(_apart(docs))
    emptied = (F.size("removed_lines") > 0) & (F.trim(F.replace("text", F.lit("\n"), F.lit(" "))) == "")
    kept = left.where(~F.coalesce(emptied, F.lit(False)))
    if "n_chars" in docs.columns:
        own = _own(docs, "n_chars")
        kept = kept.withColumn(own, F.when(F.size("removed_lines") > 0, F.length("text")).otherwise(F.col(own)).cast(docs.schema["n_chars"].dataType))
    return _restored(kept, docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group of near-duplicates."""
    groups = group_near_duplicates(docs.select("doc_id", "text"))
    dropped = groups.where("not kept").select("doc_id").distinct()
    return _restored(_apart(docs).join(dropped, "doc_id", "left_anti"), docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    marked = find_passages(_apart(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _restored(marked.where(F.size("spans") == 0), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all texts into training sequences of 4096 tokens."""
    return pack_texts(docs.select("doc_id", "text"), vocabulary_path("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

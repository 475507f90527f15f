"""From raw documents to piece ids: the cleaning pipeline of a training corpus.

Each stage takes the documents its predecessor kept and a folder of Parquet tables
(``labels`` teaches the quality model, ``benchmark`` holds the test passages), and
returns documents with the same columns; the last one adds the ids.  Stages are
written to shared storage one by one, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tickflow.llm.decontamination import leaked_passages
from tickflow.llm.near_duplicates import near_duplicates
from tickflow.llm.quality_model import fit_quality, with_quality
from tickflow.llm.repeated_lines import without_repeated_lines
from tickflow.llm.sentencepieces import read_model, with_pieces
from tickflow.llm.shared import fresh, stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the quality model finds at least as likely good as bad."""
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"), "doc_id", "text", "quality")
    score = fresh("quality_score", docs.columns)
    return with_quality(docs, model, score_column=score).where(F.col(score) >= 0.5).drop(score)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that an earlier document or line holds already, and documents that hold nothing else."""
    cleaned = without_repeated_lines(docs)
    changed = F.size("removed_lines") > 0
    cleaned = cleaned.where(~changed | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        cleaned = cleaned.withColumn("n_chars", F.when(changed, F.char_length("text").cast(kind)).otherwise(F.col("n_chars")))
    return cleaned.select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates; of rows that share an id one stays too,
    the same in every run.

    Rows without an id are kept, one of each text.
    """
    kept = near_duplicates(docs).where("kept AND doc_id IS NOT NULL").select("doc_id")
    number = fresh("number", docs.columns)
    named = docs.join(kept, "doc_id", "left_semi").withColumn(number, F.row_number().over(W.partitionBy("doc_id").orderBy(F.xxhash64("text"))))
    nameless = docs.where("doc_id IS NULL").dropDuplicates(["text"])
    return named.where(F.col(number) == 1).select(*docs.columns).union(nameless.select(*docs.columns))


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    leaked = leaked_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select("text_key").distinct()
    key = fresh("text_key", docs.columns)
    return docs.withColumn(key, F.xxhash64("text")).join(leaked.toDF(key), key, "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the ids of every text's pieces."""
    return with_pieces(docs, read_model(spark))


STAGES = [
    ("quality", keep_good),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_leaked),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the documents of a folder through all stages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

"""From raw documents to piece ids for training, in five stored stages.

Each stage takes the documents that the one before has kept and returns documents with the
same columns; the last returns their piece ids and their position in training order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import curriculum, line_runs, pieces, simhash, toxicity
from encore.llm.queries import held_out
from encore.sources.storage import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is under 0.7."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out(F.col("doc_id")))
    model = toxicity.fit(docs, labels)
    return docs.filter(toxicity.toxicity(F.col("text"), model) < 0.7)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long lines that others hold too."""
    left = line_runs.strip_repeated_lines(docs)
    length = F.when(F.col("n_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", length).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs, shingle=4, distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often, and in the order, as the mix of sources reads them."""
    return curriculum.in_training_order(docs, curriculum.cyclic_schedules(docs, [5.0, 2.0, 1.0]))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``source``, ``piece_ids`` and ``position`` of each stored document.

    Sorting by ``position`` gives the order in which ``docs`` were written.  Stored rows are
    not read in that order, so it is taken from the numbers in their file's name and their
    row in the file.
    """
    number = lambda pattern: F.regexp_extract("_metadata.file_name", pattern, 1).cast("int")
    position = F.struct(number(r"^part-(\d+)").alias("part"), number(r"-c(\d+)\.").alias("file"),
                        F.col("_metadata.row_index").alias("row"))
    return docs.select("doc_id", "source", pieces.piece_ids(F.col("text")).alias("piece_ids"),
                       position.alias("position"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written and read again.  Sort the
    result by ``position`` for training order."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""A corpus from raw documents to packed training windows, stage by stage.

Each stage takes the documents that the stage before kept and returns a table
of the same columns; the last one returns packed windows. run() writes every
stage's table as Parquet and reads it back for the next, so a failed stage is
repeated from the last table and not from the start.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailfold.llm import decontaminate, language, packing, pii, simhash
from trailfold.llm.queries import TOKENIZER
from trailfold.session import ensure_checkpoint_dir, shared_dir

#: Languages that the corpus keeps; all of them if None.
LANGUAGES: list[str] | None = None


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the predicted language into `lang`; documents without a letter or in an unwanted language go.

    A table without any labelled language keeps its documents as they are.
    """
    return language.keep_identified(docs, language.train(docs), LANGUAGES)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, one with the smallest id.

    Rows that share an id but not their text are documents of their own. Rows
    without an id stay.
    """
    rows, prints = simhash.linked_prints(docs, shingle_words=3, max_bits=3)
    first = prints.where("first_id is not null").groupBy("root").agg(F.min(F.struct("first_id", "fp")).alias("first"))
    first = first.select(F.col("first.first_id").alias("kept_id"), F.col("first.fp").alias("kept_fp")).checkpoint()
    of_first = (F.col("doc_id") == F.col("kept_id")) & (F.col("fp") == F.col("kept_fp"))
    marked = rows.where("doc_id is not null").join(first, of_first, "left").groupBy(F.col("doc_id").alias("marked_id"))
    marked = marked.agg((F.count("kept_id") == 0).alias("copy"), (F.count(F.lit(1)) > 1).alias("repeated"))
    marked = marked.where("copy or repeated").checkpoint()
    repeated = marked.where("repeated and not copy")
    once = docs.join(marked, docs["doc_id"] == marked["marked_id"], "left_anti")
    # Only where an id is repeated does the text decide which of its rows stay.
    again = docs.join(repeated, docs["doc_id"] == repeated["marked_id"], "left_semi")
    again = again.select(
        F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), simhash.text_fingerprint(F.col("text"), 3).alias("fp")
    )
    again = again.join(first, (F.col("id") == F.col("kept_id")) & (F.col("fp") == F.col("kept_fp")), "left_semi")
    return once.unionByName(again.dropDuplicates(["id", "fp"]).select("row.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark; null texts contain none."""
    return decontaminate.keep_clean(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), window=10)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; n_chars follows the new text, nulls stay null."""
    masked = pii.mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into windows of 2048 tokens; a null or empty text is an end mark only."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), window=2048)


STAGES = [
    ("language ID", identify_language),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("PII", mask_personal_data),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the packed windows."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), shared_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage_{number}")
        docs = spark.read.parquet(f"{folder}/stage_{number}")
    return docs

"""The text operators as queries over a folder of tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailfold.llm import collocations, decontaminate, language, packing, pii, quality, simhash
from trailfold.llm import spotsigs, suffixes, suffixtree, toxicity, vectorcodes, warc
from trailfold.session import shared_dir

TOKENIZER = "byte_bpe_50k.json"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def id_share(parts: int, id_col: str = "doc_id"):
    """Which of so many parts a row belongs to, by the CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string")) % parts


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of personal data in every document."""
    return pii.personal_data(read(spark, folder, "documents"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SpotSigs fingerprints of every document and of an edited form of it."""
    return spotsigs.compare_with_edited(read(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read(spark, folder, "documents"), shingle_words=3, max_bits=3)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words or more in every document."""
    found = decontaminate.benchmark_hits(read(spark, folder, "documents"), read(spark, folder, "benchmark"), window=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter is held out of training."""
    docs = read(spark, folder, "documents")
    held_out = id_share(4) == 2
    model = language.train(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 200-byte strings that occur more than once."""
    return suffixes.remove_repeats(read(spark, folder, "documents"))


def _classified(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select(
        "doc_id",
        (id_share(3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out of training."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = toxicity.train(docs, labels.where(id_share(3) != 1))
    return _classified(toxicity.toxicity_scores(docs, model), 0.7)


def packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into windows of 2048 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return packing.pack_documents(read(spark, folder, "documents"), path, window=2048, with_ids=False).drop("ids")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back from them."""
    target = shared_dir(spark, "archives")
    written = warc.write_archives(read(spark, folder, "pages"), target)
    return warc.archived_records(spark, target, [r.archive for r in written.collect()])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out of training."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = quality.train(docs, labels.where(id_share(3) != 1))
    return _classified(quality.quality_scores(docs, model), 0.5)


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding as 16 codebook entries, with its squared error."""
    return vectorcodes.compress(read(spark, folder, "embeddings"), parts=16, entries=64, rounds=2)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document; a seventh is held out of training."""
    docs = read(spark, folder, "documents")
    held_out = id_share(7) == 2
    tree, _ = suffixtree.train(docs.where(~held_out))
    return suffixtree.text_scores(docs, tree, learned=~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(tree.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 phrases of two to four words that belong together most."""
    return collocations.collocations(read(spark, folder, "documents"), least=30, top=2000)

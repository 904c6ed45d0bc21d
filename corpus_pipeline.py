"""From raw documents to token files for training, in five stages.

Each stage works on what the one before it kept. Its result is written as Parquet in the shared
working folder and read again, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxframe.llm import decontaminate, mixing, neardup, quality, tokenstore
from wxframe.llm.queries import tokenizer_file
from wxframe.sources.tables import read_table, work_dir


def keep_sound_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the weighed quality rules reject."""
    return quality.keep_sound(docs, work_dir(spark, "quality") + "/counted")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group linked by a similarity of 0.8 or more."""
    return neardup.keep_distinct(docs, work_dir(spark, "neardup"), percent=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    return decontaminate.keep_uncontaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and drop documents until every source has its share of the words."""
    return mixing.mix(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token files; return each document's place and checksum as read back from them."""
    folder = work_dir(spark, "tokens")
    tokenstore.write_store(docs, folder, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return tokenstore.store_summary(spark, folder)


STAGES = [
    ("quality rules", keep_sound_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the result of the last."""
    docs = read_table(spark, tables_dir, "documents")
    folder = work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.mode("error").parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs

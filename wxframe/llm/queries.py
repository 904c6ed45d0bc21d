"""Corpus-preparation jobs over the stored tables.

Each job takes ``(spark, tables_dir)`` and returns one row per document or page. Tokenizer files
are found in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wxframe.llm import (
    bytebpe,
    decontaminate,
    filteraudit,
    mixing,
    neardup,
    pagetext,
    phrases,
    pseudonyms,
    quality,
    repeats,
    tokencount,
    tokenstore,
    urlfilter,
)
from wxframe.sources.tables import read_table, work_dir


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


#: Longest first wins: ``.org`` and French ``.com`` pages are wanted, some others are not.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's url."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    judged = urlfilter.judge_urls(pages, URL_RULES, work_dir(spark, "urls") + "/keys")
    return judged.select("page_id", "host", "path", "rule", "verdict")


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page, found by the wrapper of its host."""
    pages = read_table(spark, tables_dir, "pages")
    return pagetext.main_texts(pages, work_dir(spark, "wrappers") + "/hosts").select("page_id", "url", "text", "n_chars")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur elsewhere too."""
    docs = read_table(spark, tables_dir, "documents")
    return repeats.without_repeats(docs, work_dir(spark, "repeats")).drop("kept")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that every document is in, and the one document kept of it."""
    docs = read_table(spark, tables_dir, "documents")
    return neardup.near_duplicates(docs, work_dir(spark, "neardup"))


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie inside a ten-word passage of a benchmark item."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return decontaminate.contamination(docs, read_table(spark, tables_dir, "benchmark")).drop("text")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document and whether the weighed votes of the quality rules keep it."""
    docs = read_table(spark, tables_dir, "documents")
    return quality.judged(docs, work_dir(spark, "quality") + "/stats")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources at weights 1, 2, 3 takes."""
    return mixing.mix_sizes(read_table(spark, tables_dir, "documents"))


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced, keyed by the secret in ``PSEUDONYM_KEY``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymised(docs, os.environ.get("PSEUDONYM_KEY", ""))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return tokencount.with_token_counts(docs, tokenizer_file("piece_bpe_32k.model")).drop("text")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as compressed token ids and return what the files hold."""
    folder = work_dir(spark, "tokens")
    docs = read_table(spark, tables_dir, "documents")
    tokenstore.write_store(docs, folder, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return tokenstore.store_summary(spark, folder)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language, from the exact counts of all documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    return phrases.collocations(phrases.frequent_phrases(docs, work_dir(spark, "phrases") + "/counts"))


def filter_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five text filters removes in every language, for every order of the filters."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    return filteraudit.filter_audit(docs, read_table(spark, tables_dir, "labels"), work_dir(spark, "filters"))


def byte_token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the bytes they decode to."""
    docs = read_table(spark, tables_dir, "documents")
    return bytebpe.round_trip_digests(docs, tokenizer_file("byte_bpe_50k.tiktoken"))

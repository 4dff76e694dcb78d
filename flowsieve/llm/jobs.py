"""Jobs that apply the corpus operators to the tables of a folder.

Every job takes ``(spark, table_root)`` and works on the whole ``documents`` or
``pages`` table under that root.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.llm import (context_tree, decontamination, language, licenses, line_rules, main_text, near_duplicates, packing,
                           passages, ranked_search, similarity_join, url_rules)

#: Sequences hold this many tokens.
SEQUENCE_TOKENS = 4096
TOKENIZER = "word_bpe_49k.json"
#: Documents with this remainder of their ``doc_id``'s CRC-32 are held out from training.
SCORE_FOLDS, SCORE_HELD_OUT = 7, 2
LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 5, 0
#: Near duplicates share this percentage of their shingles.
NEAR_PERCENT = 85
#: Rules for URLs: host, start of the path, verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def table(spark: SparkSession, table_root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{table_root}/{name}.parquet")


def tokenizer_file() -> str:
    """The sequence tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def fold(folds: int) -> Column:
    """A document's fold, from the CRC-32 of its ``doc_id`` as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def pack_documents(spark: SparkSession, table_root: str) -> DataFrame:
    """Where each piece of each tokenized document stands in the training sequences."""
    pieces = packing.token_pieces(table(spark, table_root, "documents"), tokenizer_file(), SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS)


def page_texts(spark: SparkSession, table_root: str) -> DataFrame:
    """The article of each page, without what surrounds it."""
    pages = table(spark, table_root, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages)


def score_texts(spark: SparkSession, table_root: str) -> DataFrame:
    """How well a language model, trained without the held-out documents, predicts each document."""
    docs = table(spark, table_root, "documents")
    held_out = fold(SCORE_FOLDS) == SCORE_HELD_OUT
    training = f"crc32(cast(cast(doc_id AS string) AS binary)) % {SCORE_FOLDS} != {SCORE_HELD_OUT}"
    return context_tree.score_documents(docs, training).withColumn("held_out", held_out)


def near_duplicate_documents(spark: SparkSession, table_root: str) -> DataFrame:
    """The group of near duplicates of each document, and whether it is the one to keep."""
    return near_duplicates.near_duplicate_groups(table(spark, table_root, "documents"), NEAR_PERCENT)


def benchmark_leaks(spark: SparkSession, table_root: str) -> DataFrame:
    """Words of each document that stand in a benchmark, and the benchmark items they come from."""
    hits = decontamination.benchmark_hits(table(spark, table_root, "documents"), table(spark, table_root, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))


def document_licenses(spark: SparkSession, table_root: str) -> DataFrame:
    """Licences that each document names or quotes."""
    return licenses.scan_licenses(table(spark, table_root, "documents"))


def repeated_passages(spark: SparkSession, table_root: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too."""
    return passages.repeated_passages(table(spark, table_root, "documents"))


def document_languages(spark: SparkSession, table_root: str) -> DataFrame:
    """The language of each document, learned from those that aren't held out."""
    docs = table(spark, table_root, "documents")
    held_out = fold(LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT
    samples = language.learn_languages(docs.where(~held_out))
    return language.identify_languages(docs, samples).withColumn("held_out", held_out)


def document_quality(spark: SparkSession, table_root: str) -> DataFrame:
    """Quality figures of each document, and whether to keep it."""
    return line_rules.judge_documents(table(spark, table_root, "documents"))


def page_url_verdicts(spark: SparkSession, table_root: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(table(spark, table_root, "pages").select("page_id", "url"), rules)


def documents_for_items(spark: SparkSession, table_root: str) -> DataFrame:
    """The ten documents that match each benchmark item's terms best."""
    return ranked_search.best_documents(table(spark, table_root, "documents"), table(spark, table_root, "benchmark"))


def similar_document_groups(spark: SparkSession, table_root: str) -> DataFrame:
    """The group of each document under links of similar shingle sets."""
    return similarity_join.similar_documents(table(spark, table_root, "documents"))

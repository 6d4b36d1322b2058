"""Jobs over a folder of tables: each reads its tables whole and returns its operator's result.

``documents`` has doc_id, text, lang, source and n_chars; ``benchmark`` has item_id and
text; ``pages`` has page_id and url; ``embeddings`` has vec_id and embedding.
Tokenizer files come from a folder that exists on every machine, by default the one
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm import (benchmark_overlap, byte_pairs, language, language_scores, longest_matches, near_duplicates, neighbours,
                           personal_data, repeated_passages, target_sampling, token_files, url_rules)
from tracklake.sources.tables import table_path

URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]
END_ID = 2


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    return repeated_passages.remove_repeated_passages(_table(spark, tables_dir, "documents")).drop("kept_text")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's url judged by the rules above."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_rules.judge_urls(_table(spark, tables_dir, "pages"), rules)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is in the benchmark's texts."""
    return benchmark_overlap.find_benchmark_overlap(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def token_file_contents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token ids, written to shard files and read back by key."""
    path = _tokenizer(tokenizer_dir, "byte_bpe_50k.json")
    return token_files.read_documents(token_files.write_token_files(_table(spark, tables_dir, "documents"), path, END_ID))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    return neighbours.nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log-probability under a word model trained on four fifths of them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = language.fold("doc_id", 5) == 1
    scores = language_scores.score_texts(docs, language_scores.fit_word_model(docs.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near duplicates."""
    return near_duplicates.near_duplicate_classes(_table(spark, tables_dir, "documents"))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    return byte_pairs.encoding_digests(_table(spark, tables_dir, "documents"), _tokenizer(tokenizer_dir, "byte_bpe_50k.tiktoken"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in every document: counts, and spans as ``kind:start:end`` text."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents"))
    exact = F.filter("spans", lambda span: span["exact"])
    count = lambda kind: F.size(F.filter(exact, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(kind) for kind in personal_data.KINDS[:4]]
    written = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")
    return found.select("doc_id", *counts, F.sha2(written(exact), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from the labels of three quarters of them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = language.fold("doc_id", 4) == 2
    found = language.identify_languages(docs, language.fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn the likelier the more their words are like the benchmark's."""
    return target_sampling.draw_like_target(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def longest_match_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded by longest matches and decoded again, as digests."""
    return longest_matches.match_digests(_table(spark, tables_dir, "documents"), _tokenizer(tokenizer_dir, "byte_bpe_50k.json"))

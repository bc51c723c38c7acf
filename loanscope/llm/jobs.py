"""The operators applied to whole corpus tables; each job takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm import (
    language_id, license_scan, line_dedup, line_frequency, minhash, passages, ppm, ranked_search, sentencepiece_bpe, url_filter, vantage_search, warc,
    whitening,
)
from loanscope.sources.sinks import work_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def piece_model(path: str | None = None) -> bytes:
    """The model file's bytes (about half a megabyte), sent to the workers with the function."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def sentencepiece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    coded = sentencepiece_bpe.encode_and_decode(table(spark, data_dir, "documents"), piece_model())
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by host rules and URL terms."""
    return url_filter.judge_urls(table(spark, data_dir, "pages"))


def remainder(key: str, modulus: int) -> Column:
    """Remainder of the key's checksum, for splits that don't depend on row order."""
    return F.crc32(F.col(key).cast("string")) % modulus


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of training."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = remainder("doc_id", 4) == 2
    model = language_id.fit(docs.where(~held_out))
    return language_id.predict(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("_language.lang").alias("lang_pred"), F.col("_language.score").alias("score"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = license_scan.scan(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places").alias("first_word"),
                        F.array_max("places").alias("last_word"), F.concat_ws(",", "phrase_labels").alias("base_labels"),
                        F.concat_ws(",", "labels").alias("labels"), "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items they leak."""
    found = passages.find_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.col("items").cast("array<string>"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page as a web-archive record, read the archives back and describe the records."""
    pages = table(spark, data_dir, "pages")
    files = warc.write_archives(pages, work_dir(spark, "page_archives"), key="page_id", url="url", payload="html")
    return warc.read_archives(files).select(
        F.col("record_key").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to_key").cast("long").alias("refers_to"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, searched exactly."""
    rows = table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return vantage_search.nearest(rows, rows.where("vec_id % 20 = 0"), k=20, relax=1.0)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents; the smallest id of each group is kept."""
    found = minhash.near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; a seventh of the documents is held out of training."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = remainder("doc_id", 7) == 2
    return ppm.score(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), F.col("n_words").alias("n_tokens"), "n_known", F.col("train_words").alias("train_tokens"),
        F.col("word_score").alias("base_score"), "score")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of the corpus."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select("doc_id", F.col("_dropped").alias("n_dropped"), "text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document, and whether it stays."""
    return line_frequency.judge(table(spark, data_dir, "documents")).drop("left", "cleaned")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector along the four leading components, each with variance 1."""
    return whitening.whiten(table(spark, data_dir, "embeddings"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to every benchmark item by their common terms."""
    return ranked_search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))

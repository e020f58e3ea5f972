"""The corpus jobs over a folder of tables, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxcorridor.llm import hyper_minhash, mixing, neighbours, packing, quality_classifier, quality_rules, repeated_strings, shared_passages, sharding, similar_texts, url_filter
from fxcorridor.sources.tables import read_table


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces placed in sequences of 4096 tokens, with the
    vocabulary in the folder that TOKENIZER_DIR names."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(read_table(spark, data_dir, "documents"), vocabulary)


def mix_to_target_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources at weights 5, 2, 1 takes of each document."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based quality counts and verdict of each document."""
    quality = quality_rules.text_quality(F.col("text"))
    judged = read_table(spark, data_dir, "documents").select("doc_id", quality.alias("quality"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judged.select("doc_id", *[F.col(f"quality.{name}").alias(name) for name in names])


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page's URL is allowed or blocked."""
    rules = spark.createDataFrame(url_filter.EXAMPLE_RULES, "host string, path string, verdict string")
    judged = url_filter.judge_urls(read_table(spark, data_dir, "pages"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards with equal row counts and the corpus's mixture of sources."""
    dealt = sharding.interleave_into_shards(read_table(spark, data_dir, "documents"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"), "source")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    found = neighbours.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned quality score of each document; a fifth of the ids is held out
    from training, so that the score can be tested on them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = quality_classifier.score_quality(read_table(spark, data_dir, "documents"),
                                              read_table(spark, data_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without strings of 200 bytes found elsewhere."""
    cut = repeated_strings.remove_repeated_strings(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near copies that each document belongs to, and its links."""
    return similar_texts.similar_text_classes(read_table(spark, data_dir, "documents"))


def passages_of_earlier_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document holds as well: one
    row per passage, with the document that keeps it."""
    found = shared_passages.find_shared_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.inline("passages"))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of near copies of each document, by two-word shingles without case."""
    return hyper_minhash.near_copy_components(read_table(spark, data_dir, "documents"))

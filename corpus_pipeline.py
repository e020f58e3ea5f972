"""From raw documents to packed training sequences, one stage after the other.

Each stage is ``(spark, docs, data_dir) -> DataFrame``; its result is stored and
read again as the ``docs`` of the next. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fxcorridor.llm.mixing import mixed_documents
from fxcorridor.llm.packing import pack_documents
from fxcorridor.llm.quality_rules import text_quality
from fxcorridor.llm.shared_passages import cut_shared_passages
from fxcorridor.llm.similar_texts import one_text_per_class
from fxcorridor.llm.storage import stored
from fxcorridor.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return docs.filter(text_quality(docs["text"])["kept"])


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each class of near copies."""
    return one_text_per_class(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave long shared passages only in the first document that holds them."""
    return cut_shared_passages(docs)


def mix_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences, with the vocabulary in
    the folder that TOKENIZER_DIR names."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near copies", keep_one_near_copy),
    ("shared passages", cut_repeated_passages),
    ("source mixture", mix_by_weight),
    ("sequence packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs

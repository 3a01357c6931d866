"""Training data from raw documents: five stages, each written before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heatgrid.llm.language import keep_known, train_language
from heatgrid.llm.packing import packed
from heatgrid.llm.quality import keep_good, train_quality
from heatgrid.llm.queries import tokenizer_file
from heatgrid.llm.repeated_text import without_repeats
from heatgrid.llm.simhash import keep_one_each
from heatgrid.sources.tables import read_table, run_dir

#: A document goes when no language has at least this share of its words.
LEAST_LANGUAGE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are mainly in one of the languages that the labelled ones are in."""
    return keep_known(docs, train_language(docs), LEAST_LANGUAGE)


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs, train_quality(docs, read_table(spark, root, "labels")))


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_each(docs)


def no_repeated_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the long passages that occur more than once."""
    return without_repeats(docs)


def sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return packed(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("repeated text", no_repeated_text),
    ("packing", sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = read_table(spark, root, "documents")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

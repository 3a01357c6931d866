"""Corpus operators applied to the tables of a folder, as functions of (spark, tables folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrid.llm.language import predict_language, train_language
from heatgrid.llm.nbest import best_segmentations
from heatgrid.llm.packing import packed
from heatgrid.llm.phrases import collocations
from heatgrid.llm.quality import judge_quality, train_quality
from heatgrid.llm.repeated_text import repeated_bytes
from heatgrid.llm.simhash import near_duplicates
from heatgrid.llm.token_store import read_documents, write_tokens
from heatgrid.llm.vector_search import best_matches, build_index
from heatgrid.sources.tables import read_table, run_dir


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document, by a classifier fitted on the labelled ones."""
    docs = read_table(spark, root, "documents")
    return judge_quality(docs, train_quality(docs, read_table(spark, root, "labels")))


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048."""
    return packed(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated strings of 400 bytes leaves of every document."""
    return repeated_bytes(read_table(spark, root, "documents"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids to a store, and read their places back from it."""
    path = f"{run_dir(spark, 'tokens')}/store"
    write_tokens(read_table(spark, root, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_documents(spark, path)


def document_segmentations(spark: SparkSession, root: str) -> DataFrame:
    """The three best segmentations of every document."""
    return best_segmentations(read_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model that never saw a fifth of them (held_out)."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = predict_language(docs, train_language(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def vector_matches(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, root, "embeddings")
    return best_matches(vectors.where("vec_id % 50 = 0"), build_index(vectors))


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest collocations of every language."""
    return collocations(read_table(spark, root, "documents"))

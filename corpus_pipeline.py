"""From raw documents to packed training sequences, in five stages.

Every stage takes what the one before it kept, written as Parquet and read again, so a lost
executor repeats at most one stage's tasks and no stage's plan grows with the pipeline.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.decontamination import drop_contaminated
from quarry.llm.language import drop_unidentified, learn_languages
from quarry.llm.near_duplicates import drop_near_duplicates
from quarry.llm.packing import pack_documents
from quarry.llm.tokens import WORD_VOCABULARY
from quarry.llm.toxicity import drop_toxic, learn_lexicon
from quarry.session import materialize
from quarry.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are in none of the languages the labelled ones are in."""
    return drop_unidentified(docs, learn_languages(docs))


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a lexicon learned from the labels marks as toxic."""
    labels = read_table(spark, root, "labels", ["doc_id", "toxic"])
    return drop_toxic(docs, learn_lexicon(docs, labels))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return drop_near_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, root, "benchmark", ["item_id", "text"]))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY))


STAGES = [
    ("language", identify_language),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, root))
    return STAGES[-1][1](spark, docs, root)

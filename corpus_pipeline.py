"""A corpus from raw documents to token ids, in five stages.

Each stage takes (spark, docs, root), works on all rows that the one before it
kept, and returns a DataFrame; `run` writes it as Parquet in the shared folder
and reads it again as the next stage's input. All but the last return the
columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rasterfold.llm import toxicity
from rasterfold.llm.bpe import encoded
from rasterfold.llm.common import stored
from rasterfold.llm.exact_dedup import without_copies
from rasterfold.llm.mixing import mixed_corpus
from rasterfold.llm.near_dedup import one_of_each_class
from rasterfold.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents scored below 0.5 by a model of the labelled ones."""
    model = toxicity.learned(docs, read_table(spark, root, "labels"))
    return toxicity.below(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each_class(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The sources at their target weights, a document once for each time it is taken."""
    return mixed_corpus(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids and decoded text of each document."""
    return encoded(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under `root`; returns doc_id, ids and decoded."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root))
    return docs

"""The text operators applied to whole tables.

Each function takes a Spark session and the folder of the input tables and
returns one row per document, with digests in place of large results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rasterfold.llm import language, toxicity
from rasterfold.llm.bpe import encoded
from rasterfold.llm.exact_dedup import text_classes
from rasterfold.llm.filter_audit import filter_interactions
from rasterfold.llm.licenses import license_notices
from rasterfold.llm.mixing import mix
from rasterfold.llm.near_dedup import near_classes
from rasterfold.llm.personal_data import KINDS, personal_data
from rasterfold.llm.quality import judged
from rasterfold.llm.simhash import linked_texts
from rasterfold.llm.token_counts import token_counts
from rasterfold.tables import read_table


def _fold(folds: int):
    """Which of `folds` parts a document belongs to, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of the sources at weights 3, 1, 2, repeating, takes of each document."""
    return mix(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Class of near-duplicate texts of each document."""
    return near_classes(read_table(spark, root, "documents"))


def word_piece_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words, word-piece tokens and unknown words of each document."""
    return token_counts(read_table(spark, root, "documents"))


def bpe_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of each document's BPE ids, and digest of the text decoded from them."""
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded(read_table(spark, root, "documents")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of each document."""
    return judged(read_table(spark, root, "documents"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For each document, the document that stays of those with its text."""
    return text_classes(read_table(spark, root, "documents")).drop("text_chars")


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, learned from two thirds of them."""
    docs = read_table(spark, root, "documents")
    net, names = language.learned(docs.where(_fold(3) != 1))
    return language.identified(docs, net, names).select(
        "doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score"
    )


def licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices of each document that has one."""
    return license_notices(read_table(spark, root, "documents"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and digest of the exactly matched personal data of each document, and all spans found."""

    def count(kind: str):
        return F.size(F.filter("exact", lambda s: s.startswith(kind + ":"))).cast("long").alias(f"n_{kind}")

    return personal_data(read_table(spark, root, "documents")).select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(F.array_join("exact", ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join("spans", ",").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labels."""
    docs = read_table(spark, root, "documents")
    model = toxicity.learned(docs, read_table(spark, root, "labels").where(_fold(5) != 0))
    return toxicity.scored(docs, model).select(
        "doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def filter_report(spark: SparkSession, root: str) -> DataFrame:
    """For each language and order of five filters, what each step keeps, removes and costs in labelled documents."""
    report = filter_interactions(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return report.drop("filter")


def fingerprint_components(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of each document and the component of near duplicates that it belongs to."""
    return linked_texts(read_table(spark, root, "documents"))

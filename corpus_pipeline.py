"""From raw documents to packed training sequences, one stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.line_dedup import drop_repeated_lines
from panelcast.llm.mixture import mix_sources
from panelcast.llm.packing import pack_documents
from panelcast.llm.repetition import judge_quality
from panelcast.llm.simhash import drop_near_duplicates
from panelcast.llm.tables import Scratch, read_table
from panelcast.llm.tokens import TokenizerFile, tokenizer_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the length and repetition rules."""
    return judge_quality(docs).filter("quality.kept").drop("quality")


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated runs of lines; those that only repeat others are left out."""
    return (drop_repeated_lines(docs).filter(r"removed_lines = 0 or text rlike '[^ \\t-\\r]'").drop("removed_lines")
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def source_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that large sources weigh less than their size."""
    return mix_sources(docs).select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, cut and placed in sequences of 2048."""
    return pack_documents(docs, TokenizerFile(tokenizer_path("byte_bpe_50k.json")))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("source mixture", source_mixture),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each one's result is written and read again."""
    scratch = Scratch(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.write(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

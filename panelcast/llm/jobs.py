"""Jobs over the tables of one folder, each returning its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.centroids import cluster_vectors
from panelcast.llm.line_dedup import drop_repeated_lines
from panelcast.llm.mixture import mix_sources
from panelcast.llm.packing import pack_documents
from panelcast.llm.passages import drop_repeated_passages
from panelcast.llm.ranking import fit_ranking
from panelcast.llm.repetition import judge_quality
from panelcast.llm.simhash import find_near_duplicates
from panelcast.llm.tables import read_table
from panelcast.llm.tokens import TokenizerFile, count_tokens, tokenizer_path
from panelcast.llm.toxicity import fit_examples, score_toxicity
from panelcast.llm.warc import read_captures, write_archives
from panelcast.session import new_work_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and the repetition verdict of every document."""
    judged = judge_quality(read_table(spark, root, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "quality.n_words", "quality.word_chars", "quality.n_symbols",
                         "quality.n_dup_lines", "quality.n_repeat_words", "quality.base_failed",
                         "quality.kept", "quality.repeated_words", "quality.longest_repeat")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return count_tokens(read_table(spark, root, "documents"),
                        TokenizerFile(tokenizer_path(BYTE_TOKENIZER)))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces in training sequences of 2048 tokens."""
    pieces = pack_documents(read_table(spark, root, "documents"),
                            TokenizerFile(tokenizer_path(BYTE_TOKENIZER)))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return find_near_duplicates(read_table(spark, root, "documents"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the runs of lines that stand earlier in the corpus."""
    return drop_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))


def deduplicated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that stand earlier in the corpus."""
    return drop_repeated_passages(read_table(spark, root, "documents").select("doc_id", "text"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """The documents mixed so that large sources weigh less than their size."""
    return mix_sources(read_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to WARC archives and list the captures read back from them."""
    path = new_work_dir(spark, "archives")
    write_archives(read_table(spark, root, "pages"), path)
    return read_captures(spark, path).select(
        F.regexp_extract("metadata.fields", r"pageId: (-?\d+)", 1).cast("long").alias("page_id"),
        "response.payload_bytes", "response.payload_digest", F.col("response.type").alias("record_type"),
        F.nullif(F.regexp_extract("response.refers_to", r"page:(-?\d+)", 1), F.lit("")).cast("long").alias("refers_to"),
        "response.target_uri")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A learned quality score for every document; a third of the labels is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = read_table(spark, root, "documents")
    ranking = fit_ranking(documents, read_table(spark, root, "labels").filter(~held_out))
    return documents.select(
        "doc_id", held_out.alias("held_out"), ranking.score(F.col("text")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document by its nearest labelled examples; a fifth of the labels is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = read_table(spark, root, "documents")
    examples = fit_examples(documents, read_table(spark, root, "labels").filter(~held_out))
    return score_toxicity(documents, examples).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's nearest centroid after ten rounds of k-means."""
    return cluster_vectors(read_table(spark, root, "embeddings")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256).alias("centroid_sha256"))

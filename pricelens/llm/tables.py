"""The corpus tables of a data folder, and intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.sources.tables import table_path

#: Columns of the documents table.
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts of the corpus: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality and toxicity labels of some documents: doc_id, quality, toxic."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat turns: conv_id, turn, role, text."""
    return spark.read.parquet(table_path(data_dir, "conversations"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test items that must not occur in training texts: item_id, text."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors: vec_id, embedding, label."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))

"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns them
with the columns of the documents table; the last returns training sequences.
Between stages the documents are written to the shared folder, so a lost executor
or a restart never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import language, packing, quality, secrets, simhash
from pricelens.llm.bpe import read_vocabulary
from pricelens.llm.splits import held_out
from pricelens.llm.tables import read_documents
from pricelens.sources.tablestore import stage


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.fit_documents(docs, quality.language_references(docs))


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language, those without a letter; mixed ones stay."""
    languages, model = language.train(docs.where(~held_out()))
    if not languages:
        # Nothing to learn from: a text with letters may be in any language.
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return language.with_language(docs, languages, model).where(F.col("lang_pred") != language.UNKNOWN).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in texts by a placeholder."""
    text = secrets.redact(F.col("text"), F.col("secret_spans"))
    return secrets.with_secret_spans(docs).withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.pack_pieces(packing.token_pieces(docs, read_vocabulary()))


STAGES = [
    ("quality rules", drop_low_quality),
    ("language ID", drop_unknown_language),
    ("near duplicates", drop_near_copies),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, over the documents of a data folder."""
    docs = read_documents(spark, sf_dir)
    for name, apply in STAGES:
        docs = stage(spark, apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

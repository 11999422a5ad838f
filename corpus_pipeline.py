"""From raw documents to packed training sequences, in four stages.

Each stage takes the documents that the one before it kept. The first three return the
same columns: toxic documents go, of near duplicates the one with the smallest id stays,
and personal data is replaced by its kind. The last gives every piece of the remaining
documents its place in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.llm import near_duplicates, packing, personal_data, toxicity
from daybook.llm.store import keep, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that a lexicon learned from the table ``labels`` doesn't find toxic. Null and empty texts stay."""
    lexicon = toxicity.learn(toxicity.labelled_documents(spark, docs, root))
    return docs.where(toxicity.scores("text", lexicon) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id.

    Texts without words are duplicates of each other. Rows that share an id stay or go together, and rows without one stay.
    """
    found = near_duplicates.near_duplicates(spark, docs)
    others = found.where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with personal data replaced by its kind. All rows stay; null texts stay null."""
    return personal_data.redact_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document's pieces with their places in the training sequences; repeated rows are packed again."""
    return packing.pack_documents(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents``, each written to the shared folder before the next."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = keep(spark, stage(spark, docs, root), name)
    return docs

"""From raw documents to packed training windows, in five stages.

Each stage takes the documents that the one before kept. All but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwise.llm.common import read_table, stored
from billwise.llm.decontamination import drop_leaks
from billwise.llm.near_dedup import near_duplicates
from billwise.llm.packing import pack_documents
from billwise.llm.personal_data import redact_personal_data
from billwise.llm.quality_rules import keep_good_documents


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return keep_good_documents(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the lowest id.

    Of several rows with that id, one is kept. Rows without an id stay only
    where no near-duplicate has one, again one of each group.
    """
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("_id")).distinct()
    rows = docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    return rows.dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaks(docs, read_table(spark, folder, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by its kind, and ``n_chars`` brought up to date."""
    return redact_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents, as token ids, laid out in training windows."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("near-duplicates", keep_one_of_each),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``, each stored before the next one reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)

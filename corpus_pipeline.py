"""Raw documents to packed training sequences, in five stages.

Every stage is a function of (spark, docs, source_dir).  Its result is written
as Parquet and read again as the next stage's ``docs``, so a stage never
repeats the work before it and a lost executor costs one stage at most.  All
stages but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrank.llm.identifiers import mask_identifiers
from stayrank.llm.line_frequency import filter_documents
from stayrank.llm.packing import pack_documents
from stayrank.llm.queries import tokenizer_file
from stayrank.llm.repeats import remove_repeats
from stayrank.llm.rows import with_text
from stayrank.llm.simhash import simhash_groups
from stayrank.session import new_run_folder


def drop_poor_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines their host repeats everywhere."""
    return filter_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one of smallest ``doc_id``."""
    first = simhash_groups(docs, shingle_words=4, radius=4).filter(
        F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("first")).distinct()
    return docs.join(first, docs["doc_id"].eqNullSafe(first["first"]), "left_semi").dropDuplicates(["doc_id"])


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without passages of 20 words or more that an earlier place already holds."""
    return with_text(remove_repeats(docs, window=20), docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with e-mail and IP addresses, card and phone numbers replaced by their kind."""
    return mask_identifiers(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents' token ids, packed into sequences of 2048."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), capacity=2048, end_id=0)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``source_dir``; returns the packed pieces."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

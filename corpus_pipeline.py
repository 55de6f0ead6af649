"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the one before it kept, written as Parquet
and read again. All but the last return documents, with the columns they came
with; the last returns packed token sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpile.llm import ngram_join, packing, personal_data, quality_rules, source_mixing
from stockpile.llm.texts import only_listed, read_documents, with_own_ids, written


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.good_documents(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group whose 5-word n-grams overlap by 80 percent.

    Rows with a NULL or repeated id are documents of their own: one of them
    stays if no other row of its group does.
    """
    rows = with_own_ids(docs)
    groups = ngram_join.join_rows(rows, words=5, percent=80)
    kept = written(groups.where("doc_id = component_id").select("doc_id"), "kept")
    given = docs.schema["doc_id"].dataType
    return only_listed(rows, kept).withColumn("doc_id", F.col("given_id").cast(given)).select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """As many tokens as the documents have, by the target weights of their languages and sources.

    Documents of scarce languages and sources come several times, some of others not at all.
    """
    return source_mixing.draw(docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens as sequences of equal length."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("quality rules", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("personal data", mask_personal_data),
    ("mixing sources", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, on a folder's documents."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""Prepare a training corpus: from raw documents to sequences ready for a model.

``STAGES`` names the steps in order. Each takes the session, the documents that the step before kept
and the folder of input tables. All but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.llm import jaccard_join, mixing, packing, queries, surrogates, toxicity
from cardwarden.plans import storage

#: Documents with this toxicity score or more go.
TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity scorer does not reject."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    texts = spark.read.parquet(f"{folder}/documents.parquet")
    lexicon = toxicity.learn_lexicon(toxicity.training_texts(texts, labels))
    score = "toxicity_score"
    return toxicity.score_toxicity(docs, lexicon, score).where(F.col(score) < TOXIC).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard_join.drop_near_duplicates(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with surrogates in place of personal data."""
    return (surrogates.replace_personal_data(docs, queries.surrogate_key(spark))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """As many documents, with sources mixed to weights smoothed between their sizes and equality."""
    return mixing.mix_sources(docs, mixing.smoothed_weights(docs, queries.MIXING_POWER))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in sequences of fixed length."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("source mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each is written and read again before the next begins."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = storage.scratch_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

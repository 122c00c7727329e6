"""Jobs over a folder of input tables, one for each operator of this package.

Each takes the session and the folder that holds ``documents.parquet``, ``embeddings.parquet`` and
the other tables, and works on whole tables.
"""

from __future__ import annotations

import os
import secrets
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.llm import (
    embedding_dedup,
    jaccard_join,
    lexical_search,
    mixing,
    neighbours,
    packing,
    passage_dedup,
    resharding,
    surrogates,
    token_alignment,
    toxicity,
    window_packing,
)
from cardwarden.plans import storage

SHARDS = 16
#: Names the session setting with the secret key of surrogates.
KEY_SETTING = "spark.cardwarden.surrogateKey"
#: Weights of sources in a mixture are their numbers of rows to this power.
MIXING_POWER = 0.5
#: Files of the folder named by TOKENIZER_DIR.
BYTE_ENCODER = "byte_bpe_50k.json"
PIECE_ENCODER = "piece_bpe_32k.model"


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies once its files have been dealt into 16 shards of equal bytes."""
    documents = _table(spark, folder, "documents")
    where = "_metadata.file_name", "_metadata.row_index"
    located = documents.select("doc_id", "text", F.col(where[0]).alias("old_file"),
                               F.col(where[1]).alias("old_row"))
    held = F.pmod(F.crc32("old_file"), F.lit(SHARDS))
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    new = resharding.reshard(located, held, size, SHARDS, storage.scratch_folder(spark, "shards"))
    columns = ["doc_id", size.cast("long").alias("size"),
               F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
               F.lit("bytes").alias("law"), F.col(new.shard).alias("shard")]
    rows = (new.rewritten.select(*columns, F.col(where[0]).alias("file"), F.col(where[1]).alias("row"))
            .union(new.untouched.select(*columns, "old_file", "old_row")))
    return (resharding.with_slots(rows, "shard", "file", "row", "slot").drop("file", "row")
            .withColumn("grown_shard", F.lit(None).cast("int")))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Components of vectors of one label that are linked by a cosine of 0.93 or more."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, folder, "embeddings"), 0.93)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in sequences of 8,192 characters."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """As many documents as there are, with large sources thinned out and small ones repeated."""
    documents = _table(spark, folder, "documents")
    return mixing.mix_sources(documents, mixing.smoothed_weights(documents, MIXING_POWER), copy="copy")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose 4-word shingles have a Jaccard similarity of 0.85 or more."""
    return jaccard_join.jaccard_components(_table(spark, folder, "documents"), 4, 85)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth vector."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors.where("vec_id % 20 = 0"), vectors, 20)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, learnt from three quarters of the labels."""
    return toxicity.toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def surrogate_key(spark: SparkSession) -> str:
    """The secret key set in the session. Without one, a local session gets a word that anybody can look up
    here, and a cluster a random key that is forgotten when this process ends."""
    key = spark.conf.get(KEY_SETTING, None)
    if key:
        return key
    return "no secret" if spark.sparkContext.master.startswith("local") else _random_key()


@cache
def _random_key() -> str:
    return secrets.token_hex(32)


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced, and how many entities each had."""
    return surrogates.replace_personal_data(_table(spark, folder, "documents"), surrogate_key(spark),
                                            "n_entities")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 bytes or more that an earlier one has."""
    return (passage_dedup.remove_repeated_passages(_table(spark, folder, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def token_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of each document lie in sequences of 1,024."""
    pieces = window_packing.token_pieces(_table(spark, folder, "documents"), _tokenizer(BYTE_ENCODER))
    digests = pieces.select("doc_id", "start", F.col("length").cast("long").alias("length"),
                            F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return window_packing.pack_pieces(digests)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two encoders meet in each document, and how common these meetings are."""
    found = token_alignment.align_tokens(_table(spark, folder, "documents"), _tokenizer(BYTE_ENCODER),
                                         _tokenizer(PIECE_ENCODER))
    return found.withColumn("groups_sha256", F.when(F.col("n_a") == 0, "").otherwise(
        F.sha2("groups", 256))).drop("groups")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents whose terms fit each benchmark item best."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))

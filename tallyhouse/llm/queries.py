"""Queries that run the corpus operators with production settings on the tables in a data directory.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``embeddings``, each stored as ``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import find_leaks, flag_leaks
from tallyhouse.llm.embedding_dedup import group_similar_embeddings
from tallyhouse.llm.lattice import PieceModel
from tallyhouse.llm.quality import score_quality, train_quality_model
from tallyhouse.llm.sentence_pieces import sample_encodings
from tallyhouse.llm.sharding import Shard, ShardTree, assign_shards, shard_for_key
from tallyhouse.llm.simhash import group_by_simhash
from tallyhouse.llm.substring_dedup import remove_passages, find_repeated_passages
from tallyhouse.llm.token_counts import count_tokens, read_word_pieces
from tallyhouse.llm.toxicity import (
    ToxicityModel,
    train_toxicity_on_executor,
    score_toxicity,
)
from tallyhouse.llm.training import sample_labelled_rows, collect_labelled_sample

PIECE_MODEL = "piece_bpe_32k.model"
_RECORD_OVERHEAD_BYTES = 16
# (number of folds, index of the fold held out from training)
TOXICITY_FOLD, QUALITY_FOLD = (5, 0), (4, 2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_piece_model() -> str:
    """Return the path of the default SentencePiece model under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def _is_held_out(num_folds: int, held_out_fold: int) -> Column:
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
        == held_out_fold
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on a bounded sample of labelled documents, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(*TOXICITY_FOLD))
    return train_toxicity_on_executor(
        sample_labelled_rows(read_table(spark, data_dir, "documents"), labels, "toxic")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag the 20% held out from training."""
    scores = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir), 0.5
    )
    return scores.select(
        "doc_id", _is_held_out(*TOXICITY_FOLD).alias("held_out"), "score", "predicted"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality and flag the 25% held out from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(*QUALITY_FOLD)
    examples = collect_labelled_sample(
        documents, read_table(spark, data_dir, "labels").filter(~held_out), "quality"
    )
    scores = score_quality(documents, train_quality_model(examples), 0.7)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def sampled_encodings(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Sample three distinct encodings per document and check that each decodes to the original text."""
    model = PieceModel.load(model_path or default_piece_model())
    return sample_encodings(read_table(spark, data_dir, "documents"), model, samples=3)


def passage_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that are exact or near duplicates of text in an earlier document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    word_count = F.aggregate(
        "removed",
        F.lit(0),
        lambda acc, span: acc + span["end_word"] - span["start_word"],
    )
    return remove_passages(documents, find_repeated_passages(documents)).select(
        "doc_id",
        (F.size("removed") > 0).alias("has_repeats"),
        word_count.alias("removed_words"),
        "removed",
        "text",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings within each label by cosine similarity >= 0.93 and keep one per group."""
    return group_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), 0.93, group_col="label"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards by id, and report each document's shard if one more shard were added."""
    tree = ShardTree.uniform(regions=2, racks_per_region=4, shards_per_rack=5)
    digests = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
            + _RECORD_OVERHEAD_BYTES
        ).alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    extended_tree = tree.extended(Shard("region1", "rack3"))
    return assign_shards(digests, tree).withColumn(
        "grown_shard", shard_for_key(F.col("doc_id"), extended_tree)
    )


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Count the words and greedily matched word pieces in each document."""
    vocabulary = read_word_pieces(vocabulary_path or default_piece_model())
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary)


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints over three-word shingles are within Hamming distance 3."""
    groups = group_by_simhash(
        read_table(spark, data_dir, "documents"), shingle_words=3, radius=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    documents = read_table(spark, data_dir, "documents")
    return flag_leaks(
        documents, find_leaks(documents, read_table(spark, data_dir, "benchmark"))
    )

"""Tokenize raw documents after removing toxic documents, near-duplicates, repeated passages and benchmark leaks.

Each stage takes a SparkSession, the previous stage's output, and the data directory, from which it reads labels or
the benchmark. Every stage except the last preserves its input columns.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.execution import materialize
from tallyhouse.llm.decontamination import find_leaks
from tallyhouse.llm.lattice import PieceModel
from tallyhouse.llm.queries import default_piece_model, read_table, toxicity_model
from tallyhouse.llm.sentence_pieces import sample_encodings
from tallyhouse.llm.simhash import group_by_simhash
from tallyhouse.llm.substring_dedup import remove_passages, find_repeated_passages
from tallyhouse.llm.texts import deduplicate_by_id, exclude_ids
from tallyhouse.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of at least 0.5, using the model trained on the labels in ``sf_dir``.

    Null and empty texts are also scored. All rows sharing a toxic id are dropped; rows with a null id are kept.
    """
    return exclude_ids(
        docs,
        score_toxicity(docs, toxicity_model(spark, sf_dir), 0.5).filter(
            "predicted = 1"
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by id, then keep the document with the smallest id in each SimHash group.

    Null and empty texts form one group. Rows with a null id are kept.
    """
    docs = deduplicate_by_id(docs)
    return exclude_ids(
        docs, group_by_simhash(docs, shingle_words=3, radius=3).filter("NOT kept")
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, recompute ``n_chars``, and drop documents that become empty.

    All other rows are unchanged, including those whose text was already null or empty.
    """
    nested_df = docs.select("doc_id", "text", F.struct("*").alias("document"))
    updated_doc = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    is_unchanged = F.size("removed") == 0
    # Applying this condition as a filter on the text would make Spark evaluate the passage removal twice.
    output_docs = F.when(is_unchanged, F.array("document")).when(
        F.col("text") != "", F.array(updated_doc)
    )
    return remove_passages(nested_df, find_repeated_passages(docs)).select(
        F.inline(output_docs)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows for ids whose text contains a benchmark item. Null or empty texts and null ids are kept."""
    return exclude_ids(docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample three distinct tokenizations per document. A null or empty text yields one row with no tokens."""
    return sample_encodings(docs, PieceModel.load(default_piece_model()), samples=3)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in the checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

"""Pipeline stages and settings for turning raw documents into a tokenized training mix.

Each stage takes a session, the previous stage's output and the input folder. All but the last
return input rows unmodified. See the operator that a stage calls for its handling of nulls, ties
and duplicate rows. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import byte_bpe
from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.mixing import mix_sources, cyclic_weights
from tillhouse.llm.quality import (
    QualityModel,
    drop_low_quality_documents,
    fit_quality_model,
)
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.text_chunks import vocabulary_path
from tillhouse.schemas import LONG
from tillhouse.sources.folders import Folder
from tillhouse.sources.scratch import create_scratch_folder, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

DEDUP_KEEP_POLICY = "largest"
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
SOURCE_WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
ENCODING_VOCABULARY = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(Folder(spark, data_dir).child(f"{name}.parquet"))


def run_stages(
    spark: SparkSession, stages: Iterable[Stage], data_dir: str
) -> DataFrame:
    """Run the stages on the input documents, writing each result to the shared scratch folder.

    A stage's intermediate data is deleted as soon as its result is written.
    """
    docs = read_table(spark, data_dir, "documents")
    for stage in stages:
        output_dir = create_scratch_folder(spark, "stage")
        with scratch_scope():
            stage(spark, docs, data_dir).write.mode("append").parquet(output_dir)
        docs = spark.read.parquet(output_dir)
    return docs


def is_held_out() -> Column:
    """Check whether a document is in the one-third holdout set used to evaluate the classifier."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the input documents and labels, excluding the holdout set."""
    train_labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), train_labels)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``data_dir``."""
    return drop_low_quality_documents(docs, train_quality_model(spark, data_dir))


def keep_one_exact_copy(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs, keep=DEDUP_KEEP_POLICY)


def keep_one_near_copy(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each SimHash cluster."""
    return drop_near_duplicates(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_HAMMING_DISTANCE
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents by source weight, so that each appears zero to three times."""
    resampled = mix_sources(
        docs, cyclic_weights(SOURCE_WEIGHTS), max_repeats=MAX_REPEATS
    )
    return resampled.select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's token ``ids``, with SHA-256 digests of the ids and decoded bytes."""
    tokenizer = byte_bpe.load_tokenizer(vocabulary_path(ENCODING_VOCABULARY))
    return byte_bpe.encode(docs, tokenizer, offsets=False, decoded=True).select(
        "doc_id",
        F.size("ids").cast(LONG).alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )

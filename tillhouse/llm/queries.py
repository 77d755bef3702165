"""Queries that run each text operator over a full input table with production settings.

The input directory holds whichever of ``documents.parquet``, ``labels.parquet``, ``pages.parquet``
and ``embeddings.parquet`` a query needs. Vocabularies are loaded from ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import corpus, mixing, neighbours, quality, warc
from tillhouse.llm.exact_dedup import find_exact_duplicates
from tillhouse.llm.html_extraction import extract_main_text, fit_block_labeller
from tillhouse.llm.simhash import find_near_duplicates
from tillhouse.llm.substring_dedup import (
    SHUFFLE_CLEANUP_CONF,
    remove_repeated_substrings,
)
from tillhouse.llm.text_chunks import vocabulary_path
from tillhouse.llm.token_counts import count_tokens
from tillhouse.schemas import INT, LONG
from tillhouse.session import with_defaults
from tillhouse.sources.scratch import materialize, create_scratch_folder

COUNTING_VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
MIN_REPEAT_BYTES = 100
REVISIT_BYTES = 1000
NUM_NEIGHBOURS = 5
QUERY_ID_STRIDE = 50


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, adverts and comments."""
    pages = corpus.read_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, fit_block_labeller(pages))
    return texts.withColumn("n_chars", F.length("text").cast(LONG))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one deduplication retains: the latest with identical text."""
    docs = corpus.read_table(spark, data_dir, "documents")
    return find_exact_duplicates(docs, keep=corpus.DEDUP_KEEP_POLICY)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate cluster."""
    docs = corpus.read_table(spark, data_dir, "documents")
    clusters = find_near_duplicates(
        docs,
        shingle_words=corpus.SHINGLE_WORDS,
        max_distance=corpus.MAX_HAMMING_DISTANCE,
    )
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each page's record metadata."""
    pages = corpus.read_table(spark, data_dir, "pages")
    archive_dir = create_scratch_folder(spark, "archives")
    archives = warc.write_archives(pages, archive_dir, min_revisit_bytes=REVISIT_BYTES)
    records = warc.read_archives(archives)
    headers = F.col("headers")
    is_revisit = F.col("record_type") == "revisit"
    revisited_bytes = F.col("http_headers")["content-length"].cast(LONG)
    return records.where(is_revisit | (F.col("record_type") == "response")).select(
        headers[warc.PAGE_ID.lower()].cast(LONG).alias("page_id"),
        F.when(is_revisit, revisited_bytes)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        "payload_digest",
        "record_type",
        headers[warc.REFERS_TO_PAGE_ID.lower()].cast(LONG).alias("refers_to"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    docs = corpus.read_table(spark, data_dir, "documents")
    counts = count_tokens(docs, vocabulary_path(COUNTING_VOCABULARY))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return substring deduplication metrics per document and a digest of the remaining bytes."""
    docs = corpus.read_table(
        with_defaults(spark, SHUFFLE_CLEANUP_CONF), data_dir, "documents"
    )
    zero = F.lit(0).cast(LONG)
    removed_bytes = F.aggregate(
        "removed", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return remove_repeated_substrings(docs, min_bytes=MIN_REPEAT_BYTES).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("removed").cast(LONG).alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and of the bytes they decode to."""
    docs = corpus.read_table(spark, data_dir, "documents")
    return corpus.tokenize(spark, docs, data_dir).drop("ids")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest embeddings by cosine similarity for each id divisible by 50."""
    embeddings = corpus.read_table(spark, data_dir, "embeddings")
    queries = embeddings.where(F.col("vec_id") % QUERY_ID_STRIDE == 0)
    return neighbours.search_index(
        neighbours.build_index(embeddings), queries, NUM_NEIGHBOURS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document adds to the training mix, with its source's target.

    There is one output row per input row, including duplicate rows and null or duplicate ids.
    """
    docs = corpus.read_table(spark, data_dir, "documents")
    word_counts = materialize(
        docs.select("doc_id", "source", mixing.word_count().alias("words"))
    )
    copies = mixing.mix_sources(
        word_counts,
        mixing.cyclic_weights(corpus.SOURCE_WEIGHTS),
        size=F.col("words"),
        max_repeats=corpus.MAX_REPEATS,
        list_unused=True,
    )
    copy_no = F.coalesce("copy_no", F.lit(0))
    last_copies = copies.where(copy_no == F.col("copies"))
    sampled_words = (copy_no * F.col("size")).alias("taken")
    return last_copies.select(
        "document.doc_id", "size", "source_size", "target", sampled_words
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the ``held_out`` labels."""
    docs = corpus.read_table(spark, data_dir, "documents")
    return quality.score_quality(
        docs, corpus.train_quality_model(spark, data_dir)
    ).select(
        "doc_id",
        corpus.is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= quality.QUALITY_THRESHOLD).cast(INT).alias("predicted"),
    )

"""From raw documents to a tokenised training mix: filter, deduplicate, mix and encode.

Run it as ``spark-submit corpus_pipeline.py DATA OUTPUT``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import corpus
from tillhouse.session import build_session

STAGES: list[tuple[str, corpus.Stage]] = [
    ("quality_classifier", corpus.keep_good_quality),
    ("exact_dedup", corpus.keep_one_exact_copy),
    ("simhash_near_dedup", corpus.keep_one_near_copy),
    ("source_mixing", corpus.mix_to_weights),
    ("byte_bpe", corpus.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, passing each stage's output to the next."""
    return corpus.run_stages(spark, [stage for _, stage in STAGES], sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the token ids as Parquet")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)

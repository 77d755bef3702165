"""Detect hot keys and mitigate data skew by salting them.

Sampling only affects partitioning. Results are the same regardless of which keys are detected.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.tasks import get_num_shuffle_partitions

SALT = "_salt"

SAMPLE_FRACTION = "spark.tillhouse.hotKeySampleFraction"
DEFAULT_SAMPLE_FRACTION = 0.01
# Keys with fewer sampled rows than this are too small to matter, regardless of their share.
MIN_SAMPLED_ROWS = 50
# Hot keys are split until this many salt buckets fit in an average shuffle partition.
SPLITS_PER_PARTITION = 4


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the hot values of ``keys``, grouped by their number of salt buckets."""

    keys: Sequence[str]
    hashes_by_pieces: dict[int, list[int]]

    def __bool__(self) -> bool:
        return bool(self.hashes_by_pieces)

    def pieces(self) -> Column:
        """Return the number of salt buckets for a row's key: 1 unless the key is hot."""
        num_salts = F.lit(1)
        for count, hashes in self.hashes_by_pieces.items():
            num_salts = F.when(F.xxhash64(*self.keys).isin(hashes), count).otherwise(
                num_salts
            )
        return num_salts

    def is_hot(self) -> Column:
        return self.pieces() > 1

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign each row one of its key's salt values.

        The salt is derived from the input partition id. Unlike a row hash, this spreads out
        duplicate rows; unlike a random number, it is stable across task retries. Each salt bucket
        therefore holds only a few tasks' input, however large the key is.
        """
        salt = F.pmod(F.spark_partition_id(), self.pieces()) if self else F.lit(0)
        return df.withColumn(SALT, salt)

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        salts = F.explode(F.sequence(F.lit(0), self.pieces() - 1)) if self else F.lit(0)
        return df.withColumn(SALT, salts)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the values of ``keys``, including nulls, with a disproportionate share of the rows.

    Fewer than n keys can each hold over 1/n of the rows, so the result collected to the driver is
    bounded by the number of shuffle partitions rather than the data size.
    """
    conf = df.sparkSession.conf
    total_splits = get_num_shuffle_partitions(df.sparkSession) * SPLITS_PER_PARTITION
    fraction = float(conf.get(SAMPLE_FRACTION, None) or DEFAULT_SAMPLE_FRACTION)
    sample_df = df.select(F.xxhash64(*keys).alias("hash")).sample(fraction, seed=0)
    frequent_keys_df = (
        sample_df.rollup("hash").count().where(F.col("count") >= MIN_SAMPLED_ROWS)
    )
    counts = dict(frequent_keys_df.orderBy(F.desc("count")).take(total_splits + 1))
    sample_size = counts.pop(None, 0)

    hashes_by_num_salts = defaultdict(list)
    for key_hash, count in counts.items():
        if (required_splits := count / sample_size * total_splits) > 1:
            hashes_by_num_salts[2 ** math.ceil(math.log2(required_splits))].append(
                key_hash
            )
    return HotKeys(keys, dict(hashes_by_num_salts))

"""Near-duplicate detection by Hamming distance between 64-bit SimHash fingerprints.

Texts are scanned once. Fingerprints are then deduplicated, so any number of documents with the same
fingerprint contribute a single row to the search.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.llm.batches import make_batch_udf
from tillhouse.llm.columns import to_utf8_bytes, column, tie_breaker
from tillhouse.llm.components import find_connected_components
from tillhouse.llm.pivot_search import FINGERPRINT_BITS, link_fingerprints
from tillhouse.operators.joins import lookup_join, materialize_lookup
from tillhouse.schemas import LONG
from tillhouse.sources.scratch import materialize, materialize_with_metrics

HASH_SEED = 42
_VOTES_PER_BATCH = np.iinfo(np.uint16).max


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. The text is
    ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words
    is a single shingle, and one with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _VOTES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _VOTES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def find_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Cluster near duplicates and return each row's id, ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest id in the connected component. Null and blank texts have fingerprint 0, which is
    matched like any other. Duplicate rows are preserved. Rows with a null id are clustered too,
    but ``component_id`` is null only if every id in the component is null.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprint_udf = make_batch_udf(docs.sparkSession, compute_fingerprints, LONG)
    fingerprints = materialize(
        docs.select(
            column(id_column), fingerprint_udf(to_utf8_bytes(text_column))
        ).toDF("id", "fingerprint")
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("id").alias("id"), F.count("*").alias("rows")
        )
    )
    roots = find_connected_components(link_fingerprints(distinct, max_distance)).toDF(
        "fingerprint", "root"
    )
    members = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    components = members.groupBy("root").agg(
        F.min("id").alias("component_id"), (F.sum("rows") > 1).alias("shared")
    )
    multi_row_components = materialize_lookup(components.where("shared"))
    duplicates = lookup_join(
        members, multi_row_components, ["root"], "inner", keys_like=roots
    )
    component_lookup = materialize_lookup(
        duplicates.select("fingerprint", "component_id")
    )
    return lookup_join(fingerprints, component_lookup, ["fingerprint"]).select(
        F.col("id").alias(id_column),
        "fingerprint",
        F.coalesce("component_id", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return the row with the smallest id (nulls last) in each near-duplicate cluster, unchanged.

    Ties on id are broken by a hash of the whole row, and identical rows are deduplicated.
    """
    row_id = column(id_column)
    key = F.struct(F.isnull(row_id), row_id.alias("id"), tie_breaker(docs))
    keyed = docs.select(key, column(text_column), F.struct("*")).toDF(
        "key", "text", "row"
    )
    components = find_near_duplicates(
        keyed, id_column="key", shingle_words=shingle_words, max_distance=max_distance
    )
    key_counts = components.groupBy(
        "key", F.expr("key <=> component_id").alias("leads")
    ).count()
    duplicate_keys, (num_canonical_duplicates,) = materialize_with_metrics(
        key_counts.where("NOT leads OR count > 1").select("key", "leads"),
        F.count_if("leads"),
    )
    deduplicated = lookup_join(keyed, duplicate_keys, ["key"], "left_anti")
    if num_canonical_duplicates:
        canonical_duplicates = lookup_join(
            keyed, duplicate_keys.where("leads"), ["key"], "left_semi"
        )
        deduplicated = deduplicated.union(canonical_duplicates.dropDuplicates(["key"]))
    return deduplicated.select("row.*")

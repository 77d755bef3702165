from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    load_tiktoken_encoding,
    sha256,
    read_document_texts,
    with_conflicting_columns,
)
from tillhouse.llm import byte_bpe, queries
from tillhouse.llm.text_chunks import chunk_texts, vocabulary_path
from tillhouse.llm.token_counts import MergeTable, count_tokens

EDGE_CASE_STRINGS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000aZé日1.'s\u0301—",
    "<|endoftext|>",
]


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(vocabulary_path(name)))


@pytest.fixture(scope="module")
def gpt2() -> Tokenizer:
    return byte_bpe.load_tokenizer(vocabulary_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = Random(1)
    random_texts = ["".join(rng.choices(EDGE_CASE_STRINGS, k=40)) for _ in range(150)]
    long_texts = [
        prose(rng, 50_000),
        "".join(rng.choices("etaoin", k=4000)),
        "a" * 5001,
    ]
    return dict(enumerate([*EDGE_CASE_TEXTS, *random_texts, *long_texts]))


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_chunking_never_splits_a_pre_token(gpt2, texts):
    def pre_tokenize(text: str) -> list[str]:
        return [pre_token for pre_token, _ in gpt2.pre_tokenizer.pre_tokenize_str(text)]

    (chunks,) = chunk_texts(pa.array(texts))
    for text, chunk_indices in zip(texts, np.split(chunks.uses, chunks.offsets[1:])):
        doc_chunks = chunks.distinct.take(chunk_indices).to_pylist()
        assert [
            pre_token for chunk in doc_chunks for pre_token in pre_tokenize(chunk)
        ] == pre_tokenize(text)


def test_bpe_merges_leftmost_lowest_rank_pair_per_sequence():
    a, b, aa, ab, aab = range(5)
    merges = MergeTable.of([(a, a, aa), (a, b, ab), (aa, b, aab)])
    sequences = [[a, a, b], [a, a, a, b], [b], [a], [b, a], [a, a, a, a, a]]
    lengths = np.array(list(map(len, sequences)))
    counts = merges.surviving_symbols(np.concatenate(sequences), lengths)
    assert counts.tolist() == [1, 2, 1, 1, 2, 3]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_match_reference_tokenizer(scattered, texts, name):
    reference = load_reference_tokenizer(name)
    docs_df = with_conflicting_columns(documents(scattered, texts.items()))
    assert sorted(count_tokens(docs_df, vocabulary_path(name)).collect()) == [
        (
            doc_id,
            len((text or "").encode()),
            len(reference.encode(text or "", add_special_tokens=False)),
        )
        for doc_id, text in texts.items()
    ]


def test_token_count_query_matches_reference_tokenizer(spark, small_data):
    reference = load_reference_tokenizer("word_bpe_49k.json")
    expected = []
    for doc_id, text in sorted(read_document_texts(small_data).items()):
        token_count = len(reference.encode(text, add_special_tokens=False))
        expected.append((doc_id, len(text.encode()), token_count, token_count > 2048))
    assert (
        sorted(queries.document_token_counts(spark, small_data).collect()) == expected
    )


@pytest.mark.parametrize(
    ("name", "ranks"),
    [
        ("byte_bpe_50k.tiktoken", "byte_bpe_50k.tiktoken"),
        ("byte_bpe_50k.json", "byte_bpe_50k.tiktoken"),
        ("byte_bpe_multi_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"),
    ],
)
def test_token_ids_match_tiktoken_and_round_trip(scattered, texts, name, ranks):
    tokenizer = byte_bpe.load_tokenizer(vocabulary_path(name))
    reference = load_tiktoken_encoding(ranks)
    docs_df = with_conflicting_columns(documents(scattered, texts.items()))
    encoded_df = byte_bpe.encode(docs_df, tokenizer, keep=docs_df.columns)
    rows = byte_bpe.decode(encoded_df, tokenizer, keep=encoded_df.columns).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == reference.encode_ordinary(text)
        assert list(zip(row.starts, row.ends)) == tokenizer.encode(text).offsets
        assert (row.decoded, row.text, row["a.b"]) == (text.encode(), text, "own a.b")


def test_decode_handles_split_characters_and_unknown_ids(spark, gpt2):
    ids = gpt2.encode("a😀").ids
    id_sequences = [ids, ids[:-1], ids[-1:], None, [], [64, 10**6], [64, None], [-1]]
    encoded_df = spark.createDataFrame(
        enumerate(id_sequences), "doc_id long, ids array<int>"
    )
    decoded = sorted(byte_bpe.decode(encoded_df, gpt2).collect())
    assert [row.text for row in decoded] == [
        "a😀",
        "a\ufffd",
        "\ufffd",
        "",
        "",
        None,
        None,
        None,
    ]
    assert decoded[1].decoded + decoded[2].decoded == "a😀".encode()


def test_rejects_incompatible_tokenizers():
    with pytest.raises(ValueError, match="changes the text"):
        byte_bpe.load_tokenizer(vocabulary_path("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="white space after"):
        byte_bpe.load_tokenizer(vocabulary_path("byte_bpe_50k.tiktoken"), r"\S+\s*|\s+")


def test_round_trip_query_matches_tiktoken(spark, small_data):
    reference = load_tiktoken_encoding("byte_bpe_50k.tiktoken")
    expected = []
    for doc_id, text in sorted(read_document_texts(small_data).items()):
        ids = reference.encode_ordinary(text)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        )
    assert sorted(queries.token_round_trip(spark, small_data).collect()) == expected

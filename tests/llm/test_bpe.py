import os
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from footfall.llm import bpe, queries
from footfall.llm.vocabulary import DEFAULT_FILE, load_vocabulary
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    sha256,
    read_stored_rows,
    with_edge_case_rows,
)
from tests.support import collect_rows

FRAGMENTS = [
    "a",
    "ab",
    "the",
    " ",
    "\n",
    "'",
    "'ll",
    "s",
    "0",
    "=",
    "é",
    "漢",
    "🙂",
    "<|endoftext|>",
]
REPEATED_FRAGMENTS = st.builds(
    str.__mul__, st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 2, 3, 67, 700])
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


def encode_unchunked(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=150, deadline=None)
@given(
    st.lists(REPEATED_FRAGMENTS, max_size=12).map("".join),
    st.sampled_from([5, 33, 500]),
)
def test_merged_leaf_encodings_match_unchunked_encoding(
    vocabulary, tokenizer, text, leaf_size
):
    leaf_encodings = [
        vocabulary.encode(leaf) for leaf in bpe.split_into_leaves(text, leaf_size)
    ]
    assert bpe.merge_encodings(leaf_encodings, vocabulary).tolist() == encode_unchunked(
        tokenizer, text
    )


def test_character_classes_match_reference_tokenizer(vocabulary, tokenizer):
    # A contraction stays intact after a letter or digit; after other symbols its apostrophe splits off.
    code_points = [
        *range(0xD800),
        *range(0xF900, 0x20000),
        *range(0x20000, 0x34000, 16),
    ]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert vocabulary.encode(text).tolist() == encode_unchunked(tokenizer, text)


def test_all_token_merges_match_reference_tokenizer(vocabulary, tokenizer):
    text = "\n".join(token.decode(errors="ignore") for token in vocabulary.tokens)
    assert vocabulary.encode(text).tolist() == encode_unchunked(tokenizer, text)


def test_edge_case_rows_and_long_unsplit_texts_round_trip(spark, vocabulary, tokenizer):
    long_texts = [
        generate_text(1, 3000),
        generate_text(2, 9000).replace(" ", ""),
        "a" * 50_001,
        "\n" * 9_001 + "x",
    ]
    rows = with_edge_case_rows(long_texts)
    result = bpe.decode(
        bpe.encode(make_documents_df(spark, rows), vocabulary, leaf_size=256),
        vocabulary,
    )
    expected = [
        (doc_id, tuple(encode_unchunked(tokenizer, text)), text or "")
        for doc_id, text in rows
    ]
    assert Counter(
        (doc_id, tuple(ids), text) for doc_id, ids, text in collect_rows(result)
    ) == Counter(expected)


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(
    spark, vocabulary, tokenizer
):
    invalid_utf8_ids = encode_unchunked(tokenizer, "a漢")[:-1] + encode_unchunked(
        tokenizer, "b"
    )
    rows = [(0, None), (1, [None, -1, 10**6, 64]), (2, invalid_utf8_ids)]
    encoded = spark.createDataFrame(rows, "doc_id INT, token_ids ARRAY<INT>")
    texts = dict(collect_rows(bpe.decode(encoded, vocabulary).select("doc_id", "text")))
    assert texts == {0: "", 1: "a", 2: tokenizer.decode(invalid_utf8_ids)}


def test_sample_round_trip_matches_reference_tokenizer(spark, sample_dir, tokenizer):
    def build_expected_row(doc_id, text):
        ids = encode_unchunked(tokenizer, text)
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        return doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(decoded)

    expected = [
        build_expected_row(*row)
        for row in read_stored_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert sorted(collect_rows(queries.bpe_round_trip(spark, sample_dir))) == sorted(
        expected
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_rejects_unsupported_tokenizer_types(name):
    with pytest.raises(ValueError):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))

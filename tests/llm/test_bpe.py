"""Test pre-tokenization, encoding, decoding and token counts against the tokenizer libraries."""

import random

import pyarrow as pa
import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tabreg.llm import bpe, token_counts
from tabreg.llm.pretokens import PreTokenizer, character_kinds
from tabreg.llm.vocabulary import from_ranks, load_vocabulary, tokenizer_path
from tests.llm.corpora import (
    SPLIT_PATTERN,
    assert_rows_equal,
    make_documents,
    edge_case_rows,
    pack_ids,
    deterministic_settings,
)

FRAGMENTS = [*"'''   \n\t\u3000\x85\x1cstmdelrvS1٣é漢🙂.-", "'re", "'ll", "'ve"]


@deterministic_settings
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=8)
)
def test_pre_tokenizer_matches_split_regex(texts):
    pre_tokens = PreTokenizer(character_kinds()).split(pa.array(texts, pa.string()))
    actual = pa.ListArray.from_arrays(
        pre_tokens.bounds, pre_tokens.values.cast(pa.string())
    )
    assert actual.to_pylist() == [regex.findall(SPLIT_PATTERN, text) for text in texts]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_rank_file_encoding_matches_tiktoken_and_round_trips(
    odd_docs, tiktoken_encoding, name
):
    encoding = tiktoken_encoding(name)
    expected = [
        (
            *row,
            pack_ids(encoding.encode_ordinary(row[1] or "")),
            (row[1] or "").encode(),
        )
        for row in edge_case_rows()
    ]
    assert_rows_equal(
        bpe.round_trip(odd_docs, load_vocabulary(tokenizer_path(name))), expected
    )


def test_json_file_encoding_matches_tokenizers_and_round_trips(
    odd_docs, vocabulary, library_ids
):
    decoded_df = bpe.decode(bpe.encode(odd_docs, vocabulary), vocabulary)
    for row in decoded_df.withColumn("ids", bpe.unpack_ids(col("ids"))).collect():
        assert (row.ids, row.decoded) == (
            library_ids(row.text),
            (row.text or "").encode(),
        )


def test_encodes_random_unicode_characters(spark, vocabulary, library_ids):
    rng = random.Random(1)
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    text = "".join(
        chr(p) + rng.choice(["", " ", "'s", "a"])
        for p in rng.sample(code_points, 20_000)
    )
    encoded_df = bpe.encode(make_documents(spark, [(1, text)]), vocabulary)
    assert encoded_df.first().ids == pack_ids(library_ids(text))


def test_matrix_and_heap_merges_match_tokenizers_at_all_widths(vocabulary, library_ids):
    rng = random.Random(2)
    lengths = [*range(1, 70), 128, 129, 600, 1024, 1025, 3000]
    words = [
        "".join(rng.choices(letters, k=n))
        for n in lengths
        for letters in ("a", "ab", "this")
    ]
    merged = bpe.merge_pre_tokens(pa.array(words), vocabulary)
    assert merged.to_pylist() == [pack_ids(library_ids(word)) for word in words]


def test_rank_file_matches_whole_token_unreachable_by_merges():
    vocabulary = from_ranks(
        {**{bytes([byte]): byte for byte in range(256)}, b"abc": 256}
    )
    merged = bpe.merge_pre_tokens(pa.array(["abc", "abcd"]), vocabulary)
    assert merged.to_pylist() == [pack_ids([256]), pack_ids(b"abcd")]


def test_invalid_utf8_decodes_to_replacement_character(spark, vocabulary):
    malformed_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert (
        bpe.round_trip(malformed_df, vocabulary).first().decoded.decode() == "a\ufffdb"
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_rejects_unsupported_tokenizers(name):
    with pytest.raises(ValueError):
        load_vocabulary(tokenizer_path(name))


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("frequent_bytes", [0, 2000, 10**7])
def test_token_counts_are_independent_of_number_of_shuffled_terms(
    odd_docs, vocabulary, library_ids, frequent_bytes
):
    counts_df = token_counts.count_tokens(
        odd_docs, vocabulary, frequent_bytes=frequent_bytes
    )
    assert_rows_equal(
        counts_df, [(*row, len(library_ids(row[1]))) for row in edge_case_rows()]
    )


def test_pre_token_table_has_one_row_per_distinct_pre_token(spark, vocabulary):
    docs = make_documents(spark, [(1, "a cat a cat"), (2, "a xqzt")])
    expected = [(b"a", 2, 1), (b" a", 1, 1), (b" cat", 2, 1), (b" xqzt", 1, 4)]
    assert_rows_equal(token_counts.pre_token_table(docs, vocabulary), expected)

"""Test encoding, decoding and token counting against the public tokenizer libraries."""

import hashlib
import random
import string

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from brackish.llm import bpe, jobs, words
from brackish.llm.texts import BLOCK_BYTES, block_slices
from brackish.llm.token_counts import count_tokens, count_merged_symbols
from brackish.llm.vocabulary import Vocabulary
from tests.helpers import assert_rows, final_plan, make_df, collect_rows
from tests.llm import helpers
from tests.llm.helpers import (
    EDGE_CASE_DOCUMENTS,
    json_token_ids,
    json_vocabulary,
    packed_ids,
    rank_tokenizer,
)

TEXT_FRAGMENTS = [
    *"'stmdrevla  \n\t!.7é½数🙂\x85\xa0\u3000\x1f\u0301",
    "'ll",
    " the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join), min_size=1
)
RANKS = jobs.tokenizer_file("tiktoken")


@settings(max_examples=300, deadline=None, derandomize=True)
@given(TEXTS)
def test_split_words_matches_reference_regex(texts):
    unique_words, (word_ids, offsets) = words.split_words(pa.array(texts))
    actual = [
        unique_words.take(ids).to_pylist() for ids in np.split(word_ids, offsets[1:-1])
    ]
    assert actual == [
        [*map(str.encode, regex.findall(helpers.SPLIT_PATTERN, t))] for t in texts
    ]


@settings(max_examples=150, deadline=None, derandomize=True)
@given(TEXTS | st.lists(st.text(max_size=30), min_size=1))
def test_merged_ids_and_counts_match_json_tokenizer(texts):
    vocabulary = json_vocabulary()
    expected = [json_token_ids(text) for text in texts]
    unique_words, word_ids = words.split_words(pa.array(texts), vocabulary.special)
    symbols = vocabulary.unmerged(unique_words)
    token_ids = word_ids.expand(bpe.apply_merges(symbols, vocabulary))
    assert token_ids.to_bytes().to_pylist() == [*map(packed_ids, expected)]
    counts = count_merged_symbols(symbols, vocabulary)
    assert word_ids.sums(counts[word_ids.values]).tolist() == [*map(len, expected)]


@pytest.mark.parametrize(
    "path", sorted(RANKS.parent.glob("*.tiktoken")), ids=lambda p: p.stem
)
def test_apply_merges_rebuilds_every_token_from_its_bytes(path):
    vocabulary, _ = rank_tokenizer(path)
    tokens = vocabulary.tokens.to_bytes()
    token_ids = bpe.apply_merges(vocabulary.unmerged(tokens), vocabulary)
    assert token_ids.values.tolist() == list(range(len(tokens)))


def test_blocks_share_word_lists_without_data_loss():
    blocks = [
        pa.array([f"same {n}", ""]) for n in range(words.BLOCKS_PER_WORD_LIST + 3)
    ]
    batches = list(words.split_words_batched(iter(blocks), ()))
    assert [len(word_list) for word_list, _ in batches] == [
        words.BLOCKS_PER_WORD_LIST + 1,
        4,
    ]
    decoded = [
        b"".join(word_list.take(block.values).to_pylist())
        for word_list, batch in batches
        for block in batch
    ]
    assert decoded == [f"same {n}".encode() for n in range(len(blocks))]


def test_text_longer_than_block_is_not_split():
    texts = pa.array(["a", "b" * 3 * BLOCK_BYTES, "", "c" * BLOCK_BYTES])
    assert block_slices(texts) == [slice(0, 1), slice(1, 3), slice(3, 4)]


def test_non_byte_level_tokenizer_is_rejected():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_json(RANKS.with_name("word_bpe_49k.json"))


def test_edge_case_rows_are_encoded_and_decoded(spark):
    vocabulary, reference = rank_tokenizer(RANKS)
    decoded = bpe.decode(
        bpe.encode(helpers.make_edge_case_documents(spark), vocabulary), vocabulary
    )
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_DOCUMENTS]
    assert_rows(
        decoded.select("doc_id", "ids", "decoded", "row"),
        [
            (i, packed_ids(reference.encode_ordinary(t)), t.encode(), "mine")
            for i, t in texts
        ],
    )


def test_count_tokens_handles_edge_case_rows(spark):
    result = count_tokens(helpers.make_edge_case_documents(spark), json_vocabulary())
    expected = [
        (doc_id, len(json_token_ids(text)), "mine")
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert_rows(result.select("doc_id", "n_tokens", "ids"), expected)


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # The malformed text is synthetic test data.
    malformed = spark.range(1).selectExpr("string(X'61FF62') AS text")
    result = count_tokens(malformed, json_vocabulary())
    assert collect_rows(result.select("n_tokens")) == [
        (len(json_token_ids("a\ufffdb")),)
    ]


def test_sample_corpus_round_trips_without_shuffle(spark, sample_data):
    expected = []
    for doc_id, text in helpers.read_table_rows(
        sample_data, "documents", "doc_id", "text"
    ):
        ids = rank_tokenizer(RANKS)[1].encode_ordinary(text)
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (packed_ids(ids), text.encode())
        ]
        expected.append((doc_id, len(ids), *digests))
    result = jobs.bpe_round_trip(spark, sample_data)
    assert_rows(result, expected)
    plan = final_plan(result)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_sample_corpus_tokens_are_counted_in_one_pass(spark, sample_data):
    documents = helpers.read_table_rows(sample_data, "documents", "doc_id", "text")
    counts = [
        (doc_id, len(text.encode()), len(json_token_ids(text)))
        for doc_id, text in documents
    ]
    result = jobs.document_token_counts(spark, sample_data)
    assert_rows(result, [(*row, row[2] > 512) for row in counts])
    plan = final_plan(result)
    assert (
        plan.count("ArrowEvalPython") == 1
        and "struct<doc_id:bigint,text:string>" in plan
    )


def test_token_count_matches_reference_for_megabyte_long_word(spark):
    rng = random.Random(9)
    texts = ["<|endoftext|>", "".join(rng.choices(string.ascii_lowercase, k=1_000_000))]
    texts += ["".join(rng.choices("aé数ñß", k=3000)), "a <|endoftext|>"]
    documents = make_df(spark, "doc_id bigint, text string", enumerate(texts)).coalesce(
        1
    )
    result = count_tokens(documents, helpers.json_vocabulary()).select(
        "doc_id", "n_tokens"
    )
    assert_rows(result, enumerate(len(helpers.json_token_ids(text)) for text in texts))


def test_round_trip_handles_edge_case_rows(spark):
    result = bpe.round_trip(
        helpers.make_edge_case_documents(spark), helpers.json_vocabulary()
    )
    expected = [
        (
            doc_id,
            helpers.packed_ids(helpers.json_token_ids(text)),
            (text or "").encode(),
            "mine",
        )
        for doc_id, text in helpers.EDGE_CASE_DOCUMENTS
    ]
    assert_rows(result.select("doc_id", "ids", "decoded", "row"), expected)

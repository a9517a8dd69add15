"""Test encoding, decoding and token counting against tiktoken and Hugging Face tokenizers."""

import os
import random
import sys
import unicodedata
from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, size, unhex
from tokenizers import Tokenizer

from cabstand.llm import bpe, transducer
from cabstand.llm.queries import RANK_FILE, TOKENIZER_FILE
from cabstand.llm.token_counts import count_tokens
from cabstand.llm.transducer import Transducer, run_chunked
from cabstand.llm.vocabulary import (
    SPLIT_PATTERN,
    Vocabulary,
    VocabularyFile,
    piece_end_mask,
)
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import executed_plan, collect_tuples

FRAGMENTS = [
    *"'stmd a1é.-\n\t\r\x00\x1c\x85\xa0\u2003漢🙂",
    "'re",
    "'ve",
    "'ll",
    "'S",
    "  ",
    " the",
    "ing",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=6,
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "I'll say: don't  \n\n  stop   ",
    "before<|endoftext|><|endoftext|> after <|endoftext|>",
    "漢字と🙂" * 3000,
    "a" * 70_001,
    generate_text(1, 200_000),
    "twice",
    "twice",
]


@cache
def machine_and_library(name):
    vocabulary = VocabularyFile.read(name).parse()
    reference = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.ids, special_tokens={}
    )
    return Transducer(vocabulary), reference


def run_encoder(encoder, texts, chunk_bytes=transducer.CHUNK_BYTES):
    result = run_chunked(encoder, pa.array(texts), chunk_bytes)
    ids = encoder.tokens(result.transitions).tolist()
    return [ids[start:end] for start, end in pairwise(result.token_offsets)]


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_piece_boundaries_match_split_pattern(texts):
    pattern = SPLIT_PATTERN.replace(r"\s", r"\p{White_Space}").replace(
        r"\S", r"\P{White_Space}"
    )
    pieces = [
        piece.encode() for text in texts for piece in regex.findall(pattern, text)
    ]
    expected = [
        index == len(piece) - 1 for piece in pieces for index in range(len(piece))
    ]
    assert piece_end_mask(pa.array(texts)).tolist() == expected


@pytest.mark.parametrize("name", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
@HYPOTHESIS_SETTINGS
@given(texts=TEXTS, chunk_bytes=st.sampled_from([1, 2, 3, 7, 64]))
def test_tokens_are_independent_of_chunk_boundaries(name, texts, chunk_bytes):
    encoder, reference = machine_and_library(name)
    assert run_encoder(encoder, texts, chunk_bytes) == [
        reference.encode_ordinary(text) for text in texts
    ]


def test_tokenization_matches_tiktoken_across_unicode_scripts():
    all_chars = map(chr, range(sys.maxunicode))
    chars = [char for char in all_chars if unicodedata.category(char) != "Cs"]
    texts = [
        f"a{char}'s 1{char}'s {char}"
        for char in chars[:700] + chars[0x2000:0x2070] + chars[700::97]
    ]
    encoder, reference = machine_and_library(RANK_FILE)
    assert run_encoder(encoder, texts) == [
        reference.encode_ordinary(text) for text in texts
    ]


def test_lookahead_is_bounded_for_very_long_pieces():
    letters = "".join(random.Random(1).choices("abcdeinorst", k=20_000))
    texts = [
        letters,
        "x " + "-" * 30_011,
        " " * 9_999 + "x",
        "ab" * 20_000,
        "0" * 10_001,
        "\n" * 5_001,
    ]
    encoder = Transducer(VocabularyFile.read(RANK_FILE).parse())
    reference = machine_and_library(RANK_FILE)[1]
    assert run_encoder(encoder, texts) == [
        reference.encode_ordinary(text) for text in texts
    ]
    assert encoder.longest_lookahead() < 4 * max(map(len, encoder.vocabulary.ids))


def test_transducer_resets_at_transition_limit_without_changing_tokens(monkeypatch):
    encoder, reference = machine_and_library(RANK_FILE)
    run_encoder(encoder, [generate_text(2, 500)])
    monkeypatch.setattr(transducer, "MAX_TRANSITIONS", 100)
    assert run_encoder(encoder, ["so short"]) == [reference.encode_ordinary("so short")]
    assert len(encoder) < 100


def test_in_vocabulary_piece_is_one_token_even_if_unreachable_by_merges():
    ids = {bytes([byte]): byte for byte in range(256)} | {b"bc": 256, b"abcd": 257}
    reference = tiktoken.Encoding(
        "made up", pat_str=SPLIT_PATTERN, mergeable_ranks=ids, special_tokens={}
    )
    texts = ["abcd", "xabcd", "abcdx", "abcd.abcd"]
    assert run_encoder(Transducer(Vocabulary(ids)), texts) == [
        reference.encode_ordinary(text) for text in texts
    ]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xf5"
            ),
            max_size=5,
        )
    )
)
def test_streaming_decode_matches_one_shot_decode(chunks):
    decoder = bpe.Utf8StreamDecoder()
    decoded = "".join(decoder.feed(bytes(chunk)) for chunk in chunks) + decoder.finish()
    assert decoded == bytes(sum(chunks, [])).decode(errors="replace")


def test_stream_decoder_emits_character_on_its_last_byte():
    decoder = bpe.Utf8StreamDecoder()
    assert [decoder.feed(bytes([byte])) for byte in "é🙂".encode()] == [
        "",
        "é",
        "",
        "",
        "",
        "🙂",
    ]


def test_edge_case_texts_match_tiktoken_and_round_trip(spark):
    vocabulary, (_, reference) = VocabularyFile.read(RANK_FILE), machine_and_library(
        RANK_FILE
    )
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS]),
        "token_ids",
        "decoded",
    )
    result_df = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    expected = [
        (reference.encode_ordinary(text or ""), text or "") for text in EDGE_CASE_TEXTS
    ]
    assert collect_tuples(result_df.select("token_ids", "decoded")) == expected
    assert_columns_preserved(result_df.drop("token_ids", "decoded"))
    verified_df = bpe.encode_verified(docs, vocabulary)
    assert collect_tuples(verified_df.select("token_ids", "round_trips")) == [
        (ids, True) for ids, _ in expected
    ]
    assert verified_df.columns == [*docs.columns, "round_trips"]
    assert (
        collect_tuples(
            docs.select(bpe.round_trip(spark, vocabulary).alias("trip")).select(
                "trip.*"
            )
        )
        == expected
    )


def test_malformed_input_decodes_to_replacement_characters(spark):
    # Deliberately corrupted input: an unknown token ID, a null ID, a truncated character, and invalid UTF-8 text.
    vocabulary = VocabularyFile.read(RANK_FILE)
    lead_byte_id = vocabulary.parse().ids[b"\xc3"]
    tokens_df = spark.createDataFrame(
        pa.table({"token_ids": [[64, 99_999, None, lead_byte_id], None, []]})
    )
    assert collect_tuples(bpe.decode(tokens_df, vocabulary).select("decoded")) == [
        ("a" + "\ufffd" * 3,),
        ("",),
        ("",),
    ]
    invalid_utf8_df = spark.range(1).select(
        unhex(lit("61ff")).cast("string").alias("text")
    )
    assert collect_tuples(
        bpe.decode(bpe.encode(invalid_utf8_df, vocabulary), vocabulary).select(
            "decoded"
        )
    ) == [("a\ufffd",)]


def test_counts_match_hugging_face_including_added_tokens(spark):
    rng = random.Random(3)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(FRAGMENTS, k=40)) for _ in range(700)
    ]
    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "n_tokens"
    )
    result_df = count_tokens(docs, VocabularyFile.read(TOKENIZER_FILE))
    assert collect_tuples(result_df.select("n_tokens")) == [
        (len(reference.encode(text or "").ids),) for text in texts
    ]
    assert_columns_preserved(result_df.drop("n_tokens"))


def test_all_null_non_string_column_has_no_tokens(spark):
    vocabulary = VocabularyFile.read(RANK_FILE)
    nulls_df = spark.range(2).select(lit(None).cast("int").alias("text"))
    result_df = count_tokens(
        bpe.decode(bpe.encode(nulls_df, vocabulary), vocabulary), vocabulary
    )
    assert collect_tuples(result_df) == [(None, [], "", 0)] * 2


def test_rank_file_counts_special_tokens_as_plain_text(spark):
    result_df = count_tokens(
        documents(spark, [(1, "<|endoftext|>")]), VocabularyFile.read(RANK_FILE)
    )
    assert result_df.first().n_tokens == 7


@pytest.mark.parametrize("encode", [bpe.encode, bpe.encode_verified])
def test_texts_are_encoded_once_without_shuffle(spark, encode):
    tokens_df = encode(
        documents(spark, [(1, "some words")]), VocabularyFile.read(RANK_FILE)
    )
    plan = executed_plan(
        tokens_df.where(size("token_ids") > 0).select(size("token_ids"), "*")
    )
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan


def test_empty_input_returns_no_rows(spark):
    vocabulary = VocabularyFile.read(RANK_FILE)
    empty_df = documents(spark, [])
    assert (
        collect_tuples(
            count_tokens(
                bpe.decode(bpe.encode(empty_df, vocabulary), vocabulary), vocabulary
            )
        )
        == []
    )


def test_rejects_unsupported_tokenizer_types():
    with pytest.raises(ValueError, match="plain byte-level BPE"):
        VocabularyFile.read("word_bpe_49k.json")

"""Tests that byte-level BPE matches tiktoken's token IDs and decodes to the original bytes."""

import base64
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfready.llm import byte_bpe, jobs
from shelfready.llm.perfect_hash import PerfectHash
from shelfready.llm.pieces import PieceCache
from shelfready.llm.tables import get_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, corpus, stored
from tests.support import bag, get_final_plan

EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from(" \n\t\xa0 'stlre.,aZé×1٣!") | st.characters(codec="utf-8")
)


def load_encoder_and_reference(name):
    lines = map(bytes.split, get_tokenizer_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        name, pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return byte_bpe.Vocabulary.read(get_tokenizer_path(name)), reference.encode_ordinary


@pytest.fixture(scope="module")
def encoders():
    return load_encoder_and_reference(jobs.BYTE_VOCABULARY)


@pytest.mark.parametrize("n_keys", [1, 2, 3, 17, 20_000])
def test_perfect_hash_is_minimal_and_collision_free(n_keys):
    keys = pa.array([b"key %d" % n for n in range(n_keys)])
    table = PerfectHash(keys)
    assert sorted(table.slots(keys)) == table.find(keys).tolist() == list(range(n_keys))
    assert set(table.find(pa.array([b"", *(b"other %d" % n for n in range(500))]))) == {
        -1
    }


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
def test_encoding_matches_tiktoken_and_round_trips(encoders, texts):
    vocabulary, reference_encode = encoders
    ids = PieceCache(vocabulary.encode)(pa.array(texts))
    assert ids.to_pylist() == list(map(reference_encode, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_unicode_letter_and_number_categories_match_tiktoken():
    characters = [chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000]
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for pattern, example in ((r"\p{L}", "a"), (r"\p{N}", "1")):
        # tiktoken drops characters that do not match its pattern, so it acts as a filter.
        encoder = tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        expected = set(bytes(encoder.encode_ordinary("".join(characters))).decode())
        pre_tokens = byte_bpe.pre_tokenize(
            pa.array([example + char for char in characters])
        )
        assert {parts[0][1] for parts in pre_tokens if len(parts) == 1} == expected


@pytest.mark.parametrize("new", ["\u088f", "\ua7ce", "\U00011de0", "\U000323b0"])
def test_encoding_matches_tiktoken_for_recent_unicode_characters(encoders, new):
    vocabulary, reference_encode = encoders
    text = f"{new}'s a{new}b 1{new}2 {new}{new}. It's é{new}'ll, {new}"
    assert PieceCache(vocabulary.encode)(pa.array([text])).to_pylist() == [
        reference_encode(text)
    ]


def test_alternate_vocabulary_matches_tiktoken_under_cache_overflow():
    vocabulary, reference_encode = load_encoder_and_reference(
        "byte_bpe_multi_50k.tiktoken"
    )
    cache = PieceCache(vocabulary.encode, max_bytes=200)
    for text in EDGE_CASE_TEXTS[1:] * 2:
        assert cache(pa.array([text])).to_pylist() == [reference_encode(text)]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_round_trip_job_reports_token_counts_and_digests(
    request, spark, encoders, folder
):
    data_dir = request.getfixturevalue(folder)
    expected = Counter()
    for doc in stored(data_dir, "documents"):
        ids = encoders[1](doc["text"] or "")
        hash_inputs = " ".join(map(str, ids)), doc["text"] or ""
        digests = (sha256(text.encode()).hexdigest() for text in hash_inputs)
        expected[doc["doc_id"], len(ids), *digests] += 1
    assert bag(jobs.bpe_round_trip(spark, data_dir)) == expected


def test_standalone_decode_restores_original_bytes(spark, encoders):
    encoded_df = byte_bpe.encode(corpus(spark, EDGE_CASE_ROWS), encoders[0])
    decoded = bag(byte_bpe.decode(encoded_df, encoders[0]), "doc_id", "decoded")
    assert decoded == Counter(
        (doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS
    )


def test_invalid_token_ids_decode_to_null(encoders):
    ids = pa.array([[64], None, [], [64, None], [-1], [10**6]], pa.list_(pa.int32()))
    assert encoders[0].decode(ids).to_pylist() == [b"a", None, b"", None, None, None]


def test_encode_replaces_invalid_utf8_and_does_not_shuffle(spark, encoders):
    # Synthetic input with a deliberately invalid UTF-8 byte.
    docs = (
        spark.range(1)
        .toDF("doc_id")
        .withColumn("text", F.lit(b"a\xffb").cast("string"))
    )
    encoded_df = byte_bpe.encode(docs, encoders[0], with_decoded=True)
    assert encoded_df.first().decoded.decode() == "a�b"
    assert "Exchange" not in get_final_plan(encoded_df)

"""Tests that token ids round-trip through the token store and match the tokenizers library."""

import shutil
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfready.llm import jobs, token_files, token_store
from shelfready.llm.tables import read_table, get_tokenizer_path
from shelfready.llm.text_encoder import TextEncoder
from shelfready.sources.files import Folder
from tests.llm.support import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, corpus, stored
from tests.support import bag

EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from(" \n\xa0'sT.,aJÉß×1́̌<|") | st.characters(codec="utf-8")
)


def load_encoder_and_reference(name):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))

    def reference_encode(text):
        return tokenizer.encode(text or "", add_special_tokens=False).ids

    return TextEncoder(get_tokenizer_path(name)), reference_encode


@pytest.fixture(scope="module")
def encoders():
    return load_encoder_and_reference(jobs.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def store(spark, sample_dir, encoders, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "a store"
    token_store.write(
        read_table(spark, sample_dir, "documents"), str(path), encoders[0], n_parts=3
    )
    return path


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
def test_per_word_encoding_matches_reference(encoders, texts):
    encoder, reference_encode = encoders
    assert encoder.by_word and encoder(pa.array(texts)).to_pylist() == list(
        map(reference_encode, texts)
    )


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    encoder, reference_encode = load_encoder_and_reference("byte_bpe_50k.json")
    assert not encoder.by_word
    assert encoder(pa.array(EDGE_CASE_TEXTS[1:-1])).to_pylist() == list(
        map(reference_encode, EDGE_CASE_TEXTS[1:-1])
    )


@pytest.mark.parametrize("folder", ["sample_dir", "empty_dir"])
def test_job_reports_offsets_and_checksums(request, spark, encoders, folder):
    data_dir = request.getfixturevalue(folder)
    expected = Counter()
    start = 0
    for doc in sorted(stored(data_dir, "documents"), key=lambda doc: doc["doc_id"]):
        ids = np.array([*encoders[1](doc["text"]), 1], "<u4")
        expected[doc["doc_id"], start, len(ids), zlib.crc32(ids)] += 1
        start += len(ids)
    assert bag(jobs.stored_token_report(spark, data_dir)) == expected


def test_edge_case_rows_with_32_bit_ids_round_trip_across_files(
    spark, encoders, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_store, "BATCH_BYTES", 50)
    path = f"{tmp_path}/store"
    token_store.write(
        corpus(spark, EDGE_CASE_ROWS),
        path,
        encoders[0],
        70_000,
        n_parts=2,
        file_bytes=1,
    )
    assert len(list(tmp_path.glob("store/*.tokens"))) > 4
    rows = token_store.read(spark, path).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in EDGE_CASE_ROWS[:-2]),
    ]
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows[:-1]]),
    ]
    expected = Counter(
        (doc_id, *encoders[1](text), 70_000) for doc_id, text in EDGE_CASE_ROWS
    )
    assert Counter((row.doc_id, *row.token_ids) for row in rows) == expected


def test_read_filters_by_doc_id_and_ignores_orphaned_files(spark, store):
    shutil.copy(next(store.glob("*.tokens")), store / "left-by-a-lost-task.tokens")
    full_df = token_store.read(spark, str(store))
    assert full_df.count() == 1000
    filtered_df = token_store.read(spark, str(store), [999, 3, 4, 12345])
    assert bag(filtered_df) == bag(full_df.where("doc_id IN (3, 4, 999)"))


def test_dictionary_improves_compression_of_short_unseen_documents(
    store, large_sample_dir, encoders
):
    texts = pa.array(
        [doc["text"][:400] for doc in stored(large_sample_dir, "documents")[-300:]]
    )
    documents = token_files.serialize_token_ids(encoders[0](texts), 2, None)
    zstd_dict = zstandard.ZstdCompressionDict((store / "dictionary").read_bytes())
    size_without_dict, size_with_dict = (
        sum(len(compressor.compress(ids)) for ids in documents)
        for compressor in (
            zstandard.ZstdCompressor(),
            zstandard.ZstdCompressor(dict_data=zstd_dict),
        )
    )
    assert size_with_dict < 0.9 * size_without_dict


def test_rejects_mismatched_dictionary_and_existing_output_path(spark, store, encoders):
    with pytest.raises(ValueError, match="another dictionary"):
        next(
            token_files.read(
                next(store.glob("*.tokens")).as_uri(), b"another dictionary"
            )
        )
    with pytest.raises(FileExistsError):
        token_store.write(corpus(spark, []), str(store), encoders[0])


def test_write_rejects_path_unreachable_from_executors_before_reading_input(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Folder, "uri", lambda _: "unknown://store/tokens")
    unreadable_df = spark.range(1).selectExpr(
        "id AS doc_id", "string(raise_error('read')) AS text"
    )
    encoder = TextEncoder(get_tokenizer_path(jobs.WORD_TOKENIZER))
    with pytest.raises(ValueError, match="unknown://store/tokens"):
        token_store.write(unreadable_df, f"{tmp_path}/tokens", encoder)

import random
import zlib
from itertools import accumulate
from math import log2
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from panelcast.llm.elias_fano import EliasFano
from panelcast.llm.queries import token_file_digests
from panelcast.llm.token_files import TokenShard, read_token_files, write_token_files
from panelcast.llm.tokenizing import Encoder, tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, add_conflicting_columns
from tests.support import values


def compute_reference_token_ids(path, texts, suffix_ids=()):
    encodings = Tokenizer.from_file(path).encode_batch(
        [t or "" for t in texts], False, False
    )
    return [[*encoding.ids, *suffix_ids] for encoding in encodings]


def build_expected_rows(path, doc_ids, texts, end_id):
    ids = compute_reference_token_ids(path, texts, [end_id])
    packed = [np.array(doc_tokens, "<u4").tobytes() for doc_tokens in ids]
    return list(
        zip(doc_ids, accumulate(map(len, ids), initial=0), map(len, ids), packed)
    )


@settings(max_examples=200)
@given(st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1)))
def test_elias_fano_round_trips_sorted_sequences(numbers):
    encoded, end_offset = EliasFano.from_bytes(
        b"x" + EliasFano.encode(sorted(numbers)).to_bytes(), 1
    )
    assert encoded.select(np.arange(len(numbers))[::-1]).tolist() == sorted(
        numbers, reverse=True
    )
    assert end_offset == 1 + len(encoded.to_bytes())


def test_elias_fano_uses_near_optimal_space_and_rejects_invalid_input():
    offsets = np.cumsum(
        np.random.default_rng(0).lognormal(6, 1.5, 50_000).astype(np.int64)
    )
    encoded = EliasFano.encode(offsets)
    assert np.array_equal(encoded.select(np.arange(50_000)), offsets)
    assert 8 * len(encoded.to_bytes()) / 50_000 < log2(offsets[-1] / 50_000) + 2.2
    with pytest.raises(IndexError):
        encoded.select([50_000])
    with pytest.raises(ValueError):
        EliasFano.encode([2, 1])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(name):
    # Build random strings from fragments that exercise a byte-level tokenizer's split rules.
    fragments = [
        *"ab Z9  \n\t\r.,'!<|é中🙂\u00a0\u0085\u2003\u3000\u1680\x1c\x7f",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(4000)
    ] + EDGE_CASE_TEXTS
    encoder = Encoder(Path(tokenizer_path(name)).read_text(), remembered_bytes=200_000)
    for _ in range(2):
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])]
        assert actual == compute_reference_token_ids(tokenizer_path(name), texts)


@pytest.mark.parametrize("end_id, width", [(2, 2), (70_000, 4)])
def test_files_contain_all_token_ids_in_order(
    spark, docs_of, vocabulary, tmp_path, end_id, width
):
    texts = [
        *EDGE_CASE_TEXTS,
        "same",
        "same",
        *(generate_text(n, 3 * n) for n in range(90)),
    ]
    doc_ids = [-(2**63), *range(7), 9, 9, *range(10, 900, 10), 2**63 - 1]
    rows = random.Random(0).sample([*zip(doc_ids, texts), (None, "no id")], 101)
    output_dir = tmp_path / "token files"
    docs = add_conflicting_columns(docs_of(rows), "start shard name")
    manifest = write_token_files(
        docs, str(output_dir), vocabulary, end_id, shard_bytes=30_000
    )
    (output_dir / "shards" / "0000000-lost-attempt.ids").write_bytes(b"half written")

    actual = read_token_files(spark, str(output_dir))
    assert values(actual) == build_expected_rows(vocabulary, doc_ids, texts, end_id)
    shard_paths = [
        output_dir / "shards" / name for _, name in values(manifest, "shard", "name")
    ]
    ids = compute_reference_token_ids(vocabulary, texts, [end_id])
    stored_ids = np.concatenate(
        [np.fromfile(f"{path}.ids", f"<u{width}") for path in shard_paths]
    )
    assert len(shard_paths) > 1 and stored_ids.tolist() == sum(ids, [])
    last_shard = TokenShard(str(shard_paths[-1]))
    assert last_shard[len(last_shard) - 1].tolist() == ids[-1]


def test_handles_empty_input_and_rejects_existing_output(
    spark, docs_of, vocabulary, tmp_path
):
    assert write_token_files(docs_of([]), str(tmp_path), vocabulary, 2).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException):
        write_token_files(docs_of(["more"]), str(tmp_path), vocabulary, 2)


def test_query_matches_reference_tokenizer(
    spark, small_dir, small_documents, vocabulary
):
    doc_ids, texts = zip(*((doc["doc_id"], doc["text"]) for doc in small_documents))
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in build_expected_rows(vocabulary, doc_ids, texts, 2)
    ]
    assert values(token_file_digests(spark, small_dir)) == expected

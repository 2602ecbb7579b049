import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelcast.llm.blocks import Blocks
from panelcast.llm.components import connected_components
from panelcast.llm.text import (
    hash_spans,
    mix64,
    shingle_sets,
    iter_text_batches,
    text_bytes,
    word_count,
)
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, shingles_of, split_words
from tests.support import values


def test_word_count_splits_on_ascii_whitespace(docs_of):
    texts = [*EDGE_CASE_TEXTS, "a\x1cb c", generate_text(1)]
    counts_df = docs_of(texts).select("doc_id", word_count("text").alias("words"))
    assert values(counts_df) == [
        (n, len(split_words(text))) for n, text in enumerate(texts)
    ]


def test_shingle_hashes_match_iff_shingles_match():
    texts = [
        *EDGE_CASE_TEXTS,
        "A b C d E f",
        "a b c d e",
        "b a c d e",
        "É",
        "é",
        "a a a a a a a",
        "ONE",
    ]
    hashes, offsets = shingle_sets(pa.array(["skipped", *texts])[1:])
    actual = [*map(set, np.split(hashes, offsets[1:-1]))]
    expected = [*map(shingles_of, texts)]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_span_hash_depends_on_every_byte_and_length():
    spans = [b"\0" * n for n in range(30)] + [
        b"a" * n + b"b" + b"a" * (40 - n) for n in range(41)
    ]
    data, offsets = text_bytes(pa.array(spans * 2))
    first, second = np.split(hash_spans(data, offsets[:-1], offsets[1:]), 2)
    assert len(set(first)) == len(spans) and list(first) == list(second)


def test_batching_does_not_split_texts():
    batches = iter_text_batches(
        pa.array(["aaa", None, "bb", "c" * 9, "d"]), max_bytes=5
    )
    assert [batch.to_pylist() for batch in batches] == [
        ["aaa", None, "bb"],
        ["c" * 9],
        ["d"],
    ]


@pytest.mark.parametrize(
    "blocks",
    [Blocks(1), Blocks(5), Blocks(11, fan_out=3), Blocks(11, fan_out=3, max_tasks=4)],
)
def test_each_block_receives_global_hash_counts(spark, blocks):
    df = spark.range(900).select(
        F.col("id").alias("doc_id"), (F.col("id") ** 2 % 701).alias("v")
    )

    def compute_hashes(block):
        return mix64(block["v"].to_numpy().astype(np.uint64))

    def lookup_totals(block, hash_counts):
        return pa.table(
            {
                "v": block["v"],
                "total": blocks.totals_of(compute_hashes(block), hash_counts),
            }
        )

    grouped = blocks.deal(df)
    hash_counts = blocks.count_hashes(
        grouped, lambda block: (compute_hashes(block), None)
    )
    actual = values(
        grouped.cogroup(hash_counts).applyInArrow(lookup_totals, "v double, total int")
    )
    assert len(actual) == 900 and set(actual) == set(
        Counter(n * n % 701 for n in range(900)).items()
    )


def test_connected_components_handles_shuffled_chain_star_and_edge_cases(table):
    chain = random.Random(0).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((500, n) for n in range(100, 300))]
    edges += [(900, 900), (None, 901), (-5, 902), (902, -5)]
    expected = [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in [*range(101, 300), 500]
    ]
    assert values(connected_components(table(edges, "a long, b long"))) == [
        *expected,
        (902, -5),
    ]
    assert connected_components(table([], "a long, b long")).isEmpty()

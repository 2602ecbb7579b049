"""Rank documents against a table of text queries using BM25 in integer arithmetic.

A score is the inner product of a query's term weights and a document's *impacts* (saturated term
frequencies), so top-k retrieval reduces to maximum inner product search.

Queries are processed in blocks of bounded size. For each block, the corpus is reduced to
per-document counts of the block's terms. These are materialized, aggregated into corpus statistics
and searched within each partition. No text or posting list is shuffled, so neither common terms nor
duplicate documents create hot keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
)
from panelcast.llm.norm_buckets import BUCKET_ROWS, NormBucketSearch, SparseVectors
from panelcast.llm.scratch import materialize
from panelcast.llm.text import Texts, marked_spans, iter_text_batches, text_bytes
from panelcast.operators.ordering import running_totals
from panelcast.session import small_table

BLOCK_TERMS = 1 << 19

_MATCH_SCHEMA = "item_id long, doc_id long, score long"
_TERM_COUNTS_SCHEMA = "doc_id long, length long, terms array<int>, counts array<int>"
_IS_TERM_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
_BATCH_BYTES = 1 << 21


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring with saturation ``k1`` in tenths and length normalization ``b`` in percent."""

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie between 0 and 100 percent"
            )

    def weights(self, doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
        """Return each term's inverse document frequency (IDF), in thousandths."""
        return np.floor(1000 * np.log((2 * n_docs + 2) / (2 * doc_freqs + 1))).astype(
            np.int64
        )

    def damping(
        self, doc_lengths: np.ndarray, n_docs: int, total_terms: int
    ) -> np.ndarray:
        """Return each document's half-saturation term frequency, in thousandths."""
        # The product can overflow 64 bits on a large corpus, although the quotient cannot.
        relative_lengths = (
            doc_lengths.astype(object) * self.b_percent * n_docs // total_terms
        )
        return self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )

    def impacts(self, counts: np.ndarray, damping: np.ndarray) -> np.ndarray:
        """Return saturated term frequencies, in millionths."""
        return 1_000_000_000 * counts // (1000 * counts + damping)


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    *,
    id_column: str = "doc_id",
    item_column: str = "item_id",
    text_column: str = "text",
    block_terms: int = BLOCK_TERMS,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return the top ``k`` documents for each query.

    The output columns are ``item_id`` (the query id), ``rank`` (1-based), ``doc_id`` and ``score``.

    The full text is tokenized into runs of letters, digits and non-ASCII characters, with A-Z
    lowercased. Query terms are deduplicated. Only positive scores are returned, and ties go to the
    smaller id. Null texts and texts with no terms never match and are excluded from the statistics.

    Rows with a null id are dropped. Duplicate documents are counted and ranked separately, while
    queries that share an id have their terms merged. Other columns are ignored, and the result is
    empty if either input is.

    The driver and each task hold one query block in memory: at most ``block_terms`` terms, plus the
    rest of its last query. Neither ``block_terms`` nor ``bucket_rows`` affects the result.
    """
    if min(k, block_terms, bucket_rows) < 1:
        raise ValueError("k, block_terms and bucket_rows must be positive")
    docs = _select_valid_texts(docs, id_column, text_column, "doc_id")
    query_terms = _assign_query_blocks(
        _select_valid_texts(queries, item_column, text_column, "item_id"), block_terms
    )
    matches = [small_table(docs.sparkSession, [], _MATCH_SCHEMA)]
    for block in range(query_terms.agg(F.max("block") + 1).first()[0] or 0):
        terms = (
            query_terms.where(F.col("block") == block)
            .select("item_id", "term")
            .toArrow()
        )
        if terms.num_rows:
            matches.append(
                _search_block(docs, terms.sort_by("item_id"), k, scoring, bucket_rows)
            )
    rank = F.row_number().over(
        Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    )
    ranked = reduce(DataFrame.union, matches).select(
        "item_id", rank.alias("rank"), "doc_id", "score"
    )
    return ranked.where(F.col("rank") <= k)


def extract_terms(texts: Texts) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into a flat binary array of terms (with duplicates) and per-text offsets."""
    data, offsets = text_bytes(texts)
    data = np.frombuffer(data.tobytes().lower(), np.uint8)
    term_mask = _IS_TERM_BYTE[data]
    starts, ends, term_offsets = marked_spans(term_mask, offsets)
    return (
        binary_array(data[term_mask], lengths_to_offsets(ends - starts)),
        term_offsets,
    )


def _select_valid_texts(
    df: DataFrame, id_column: str, text_column: str, id_alias: str
) -> DataFrame:
    selected = df.select(
        df[id_column].cast("long").alias(id_alias), df[text_column].alias("text")
    )
    return selected.where(F.col(id_alias).isNotNull() & F.col("text").isNotNull())


def _assign_query_blocks(queries: DataFrame, block_terms: int) -> DataFrame:
    """Return each query's distinct terms along with its assigned ``block``."""

    @F.arrow_udf("array<binary>")
    def split_terms(texts: pa.Array) -> pa.Array:
        terms, offsets = extract_terms(texts)
        return list_array(terms.cast(pa.binary()), offsets)

    terms = queries.select("item_id", F.explode(split_terms("text")).alias("term"))
    terms = materialize(terms.distinct())
    query_sizes = terms.groupBy("item_id").agg(F.count("*").alias("terms"))
    blocks = running_totals(query_sizes, [], "item_id", ["terms"]).select(
        "item_id", F.floor(F.col("terms_before") / block_terms).alias("block")
    )
    return materialize(terms.join(blocks, "item_id").sortWithinPartitions("block"))


def _search_block(
    docs: DataFrame, query_terms: pa.Table, k: int, scoring: Bm25, bucket_rows: int
) -> DataFrame:
    """Return each partition's top ``k`` documents for every query in a block."""
    encoded = (
        query_terms["term"].cast(pa.large_binary()).combine_chunks().dictionary_encode()
    )
    term_counts = materialize(_term_counts(docs, encoded.dictionary))
    n_docs, total_terms = term_counts.agg(F.count("*"), F.sum("length")).first()
    doc_freqs = _document_frequencies(term_counts, len(encoded.dictionary))

    ids = query_terms["item_id"].to_numpy()
    term_ids = encoded.indices.to_numpy()
    offsets = run_offsets(ids)
    weights = scoring.weights(doc_freqs, n_docs)[term_ids]
    can_score = (weights > 0) & (doc_freqs[term_ids] > 0)
    queries = SparseVectors(offsets, term_ids, weights).where(can_score)
    item_ids = ids[offsets[:-1]]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = NormBucketSearch(queries, k, bucket_rows)
        for batch in batches:
            vectors = _impact_vectors(batch, scoring, n_docs, total_terms)
            search.offer(batch["doc_id"].to_numpy(), vectors)
        query_idx, doc_ids, scores = search.matches()
        yield pa.record_batch(
            [item_ids[query_idx], doc_ids, scores], ["item_id", "doc_id", "score"]
        )

    return term_counts.mapInArrow(search_partition, _MATCH_SCHEMA)


def _term_counts(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return the length and in-vocabulary term counts of each document that has any terms."""

    def count_batch(texts: Texts) -> list[pa.Array]:
        terms, offsets = extract_terms(texts)
        term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
        keys = (offsets_to_row_indices(offsets) * len(vocabulary) + term_ids)[
            term_ids >= 0
        ]
        keys, counts = np.unique(keys, return_counts=True)
        rows, term_ids = np.divmod(keys, len(vocabulary))
        row_offsets = np.searchsorted(rows, np.arange(len(offsets)))
        lists = (
            list_array(values.astype(np.int32), row_offsets)
            for values in (term_ids, counts)
        )
        return [pa.array(np.diff(offsets)), *lists]

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = zip(
                *map(count_batch, iter_text_batches(batch["text"], _BATCH_BYTES))
            )
            columns = [batch["doc_id"], *map(pa.concat_arrays, chunks)]
            yield pa.record_batch(columns, ["doc_id", "length", "terms", "counts"])

    return docs.mapInArrow(count_terms, _TERM_COUNTS_SCHEMA).where(F.col("length") > 0)


def _document_frequencies(term_counts: DataFrame, vocabulary_size: int) -> np.ndarray:
    """Count the documents that contain each vocabulary term."""
    totals = (
        term_counts.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freqs = np.zeros(vocabulary_size, np.int64)
    doc_freqs[totals["term"].to_numpy()] = totals["count"].to_numpy()
    return doc_freqs


def _impact_vectors(
    batch: pa.RecordBatch, scoring: Bm25, n_docs: int, total_terms: int
) -> SparseVectors:
    sizes = batch["terms"].value_lengths().to_numpy()
    damping = scoring.damping(batch["length"].to_numpy(), n_docs, total_terms).repeat(
        sizes
    )
    impacts = scoring.impacts(
        batch["counts"].flatten().to_numpy().astype(np.int64), damping
    )
    vectors = SparseVectors(
        lengths_to_offsets(sizes), batch["terms"].flatten().to_numpy(), impacts
    )
    return vectors.where(impacts > 0)

"""Score toxicity with a factorization machine over hashed terms.

A linear model is additive over words, so it cannot distinguish an insult aimed at a group from the
same insult and group in separate texts. A factorization machine also models pairwise interactions.

A text's terms are its words, with ASCII punctuation removed and A-Z lowercased, plus five-byte
stems of longer words, which generalize across inflections. A term's value is the square root of
its relative frequency in the text. Terms strongly associated with toxic texts get a higher learning
rate for their linear weights, so a rare insult's signal is not diluted by co-occurring words.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import list_array, lengths_to_offsets, offsets_to_row_indices
from panelcast.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    TrainingSettings,
)
from panelcast.llm.text import (
    Texts,
    hash_spans,
    marked_spans,
    iter_text_batches,
    text_bytes,
)

HASH_BITS = 22

_STEM_BYTES = 5
_TEXT_BATCH_SIZE = 1 << 32 - HASH_BITS
_MIN_DOC_FREQUENCY = 2
_MIN_LEARNING_RATE_SCALE = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of hash buckets and the factorization machine trained on them."""

    buckets: np.ndarray
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        rows_per_class: int = 5000,
        training: TrainingSettings = TrainingSettings(),
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "toxic",
    ) -> "ToxicityModel":
        """Train on a seeded, stratified sample of at most ``rows_per_class`` full texts per class.

        The bias is then corrected to match the class distribution of all labelled rows. The
        model does not depend on partitioning, and has at most ``2**HASH_BITS`` terms.

        Labels other than 0 and 1, null ids and labels without a document are ignored, and rows are
        deduplicated. If either class is missing, every text gets the smoothed positive rate.
        Other columns of either table are ignored.
        """
        valid_labels = (
            labels.select(id_column, labels[label_column].cast("int"))
            .toDF("id", "label")
            .where(F.col("id").isNotNull() & F.col("label").isin(0, 1))
            .distinct()
        )
        totals = np.array(
            valid_labels.agg(*(F.count_if(F.col("label") == n) for n in (0, 1))).first()
        )
        sample_key = F.xxhash64(F.lit(training.seed), "id")
        clean, toxic = (
            valid_labels.where(F.col("label") == label)
            .orderBy(sample_key, "id")
            .limit(rows_per_class)
            for label in (0, 1)
        )
        sample = (
            docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
            .join(F.broadcast(clean.union(toxic)), "id")
            .groupBy("id", "label")
            .agg(F.min("text").alias("text"))
            .select("id", "label", _term_lists("text").alias("terms"))
            .toArrow()
            .sort_by([("id", "ascending"), ("label", "ascending")])
        )
        return cls._from_sample(
            sample, totals, np.minimum(totals, rows_per_class), training
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic.

        A text that is null, empty or has no known terms is scored by the bias alone.
        """
        buckets, machine = self.buckets, self.machine

        @F.arrow_udf("double")
        def score_toxicity(texts: pa.Array) -> pa.Array:
            feature_index = _build_feature_index(buckets)
            scores = [
                machine.probabilities(
                    _filter_known_terms(hashed_terms(batch), feature_index)
                )
                for batch in iter_text_batches(texts, max_rows=_TEXT_BATCH_SIZE)
            ]
            return pa.array(np.concatenate(scores))

        return score_toxicity(text)

    @classmethod
    def _from_sample(
        cls,
        sample: pa.Table,
        totals: np.ndarray,
        sample_sizes: np.ndarray,
        training: TrainingSettings,
    ) -> "ToxicityModel":
        labels = sample["label"].to_numpy()
        class_counts = np.bincount(labels, minlength=2)
        if not class_counts.all():
            odds = (class_counts[1] + 0.1) / (class_counts[0] + 0.9)
            bias_only_model = FactorizationMachine(
                np.log(odds), np.zeros((0, 1), np.float32)
            )
            return cls(np.zeros(0, np.int32), bias_only_model)

        buckets, values = sample["terms"].combine_chunks().flatten()
        rows = SparseRows(
            *(a.to_numpy() for a in (buckets.values, values.values, buckets.offsets))
        )
        is_toxic = np.repeat(labels == 1, np.diff(rows.offsets))
        doc_freq = np.bincount(rows.features)
        vocabulary = np.flatnonzero(doc_freq >= _MIN_DOC_FREQUENCY).astype(np.int32)
        toxic_doc_freq = np.bincount(rows.features[is_toxic], minlength=len(doc_freq))
        lr_scales = _learning_rate_scales(
            doc_freq[vocabulary], toxic_doc_freq[vocabulary]
        )

        train_rows = _filter_known_terms(rows, _build_feature_index(vocabulary))
        machine = FactorizationMachine.fit(train_rows, labels, lr_scales, training)
        downsampling_factors = totals / sample_sizes
        bias = machine.bias + np.log(downsampling_factors[1] / downsampling_factors[0])
        return cls(vocabulary, replace(machine, bias=bias))


def hashed_terms(texts: Texts) -> SparseRows:
    """Hash each text's terms into buckets, weighted by the square root of relative frequency."""
    data, offsets = text_bytes(texts)
    data = np.frombuffer(data.tobytes().lower(), np.uint8)
    in_word = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    starts, ends, word_offsets = marked_spans(in_word, offsets)
    has_stem = ends - starts > _STEM_BYTES
    rows = offsets_to_row_indices(word_offsets).astype(np.uint32)
    stem_starts = starts[has_stem]
    hashes = hash_spans(
        data, np.append(starts, stem_starts), np.append(ends, stem_starts + _STEM_BYTES)
    )
    rows = np.append(rows, rows[has_stem])
    keys = rows << HASH_BITS | (hashes >> np.uint64(64 - HASH_BITS)).astype(np.uint32)
    keys, counts = np.unique(keys, return_counts=True)
    text_indices, buckets = np.divmod(keys, 1 << HASH_BITS)
    values = np.sqrt(counts / np.bincount(rows)[text_indices]).astype(np.float32)
    lengths = np.bincount(text_indices, minlength=len(texts))
    return SparseRows(buckets.astype(np.int32), values, lengths_to_offsets(lengths))


def _build_feature_index(buckets: np.ndarray) -> np.ndarray:
    feature_index = np.full(1 << HASH_BITS, -1, np.int32)
    feature_index[buckets] = np.arange(len(buckets))
    return feature_index


def _filter_known_terms(rows: SparseRows, feature_index: np.ndarray) -> SparseRows:
    features = feature_index[rows.features]
    return rows._replace(features=features).keep(features >= 0)


def _term_lists(text_column: str) -> Column:
    @F.arrow_udf("struct<buckets: array<int>, values: array<float>>")
    def list_terms(texts: pa.Array) -> pa.Array:
        chunks = []
        for rows in map(
            hashed_terms, iter_text_batches(texts, max_rows=_TEXT_BATCH_SIZE)
        ):
            fields = [
                list_array(values, rows.offsets)
                for values in (rows.features, rows.values)
            ]
            chunks.append(pa.StructArray.from_arrays(fields, ["buckets", "values"]))
        return pa.concat_arrays(chunks)

    return list_terms(text_column)


def _learning_rate_scales(
    doc_freq: np.ndarray, toxic_doc_freq: np.ndarray
) -> np.ndarray:
    """Derive each term's learning rate scale from its log-odds ratio minus the standard error.

    Based on Wang and Manning (2012).
    """
    prior = (toxic_doc_freq.sum() + 1) / (doc_freq.sum() + 2)
    toxic_counts = toxic_doc_freq + prior
    clean_counts = doc_freq - toxic_doc_freq + 1 - prior
    log_odds_ratio = np.log(toxic_counts / clean_counts * (1 - prior) / prior)
    lower_bound = np.maximum(
        log_odds_ratio - np.sqrt(1 / toxic_counts + 1 / clean_counts), 0
    )
    return (_MIN_LEARNING_RATE_SCALE + lower_bound**2).astype(np.float32)

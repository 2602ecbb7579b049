"""Language identification with hyperdimensional vectors (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random bipolar vector. A trigram vector *binds* its letter vectors by rotating
each by its position and multiplying them. A text vector *bundles* (sums) its trigram vectors, and a
language prototype bundles its text vectors. A text is assigned the language whose prototype has the
highest cosine similarity.

Letter vectors are derived from the code point and a seed, so any script works without a lookup
table. Texts are lowercased, and each run of non-letters is collapsed to one space. A trigram is
weighted by the rounded square root of its count, so that a repeated line cannot dominate a text.

Cosine similarity grows with text length: a single word in a known language scores lower than a page
in an unseen language. Texts are therefore accepted based on *likeness*: the similarity divided by
the expected similarity of a text with the same number of trigrams sampled from that language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import (
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
)
from panelcast.llm.text import GOLDEN_RATIO_64, Texts, mix64, iter_text_batches

UNDETERMINED = "und"

_SPACE = 0x20
_TEXT_BATCH_SIZE = 256
_TRIGRAM_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LanguageModel:
    """Prototype vector and total trigram weight for each language, sorted by language name."""

    languages: tuple[str, ...]
    prototypes: np.ndarray
    weights: np.ndarray
    seed: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        dimensions: int = 2048,
        seed: int = 0,
        *,
        text_column: str = "text",
        language_column: str = "lang",
        max_languages: int = 2000,
    ) -> "LanguageModel":
        """Train on the full text of every labelled document that contains at least one letter.

        Tasks emit integer partial sums per language, so the model does not depend on partitioning.
        Duplicate rows are each counted. To bound the model size, more than ``max_languages`` labels
        raise ``ValueError``. Other columns are ignored, and empty input produces a model with no
        languages.
        """
        if dimensions < 64 or dimensions % 64:
            raise ValueError("dimensions must be a positive multiple of 64")
        labelled = docs.select(
            docs[text_column].alias("text"),
            docs[language_column].cast("string").alias("lang"),
        ).dropna()

        def bundle_languages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield _language_bundles(batch, dimensions, seed)

        sums = (
            labelled.mapInArrow(bundle_languages, "lang string, bundle array<long>")
            .select("lang", F.posexplode("bundle").alias("place", "value"))
            .groupBy("lang", "place")
            .agg(F.sum("value").alias("value"))
            .where(F.col("value") != 0)
            .limit(max_languages * (dimensions + 1) + 1)
            .toArrow()
        )
        languages, lang_indices = np.unique(
            sums["lang"].to_numpy(), return_inverse=True
        )
        if len(languages) > max_languages:
            raise ValueError(f"{language_column} has more than {max_languages} values")
        bundles = np.zeros((len(languages), dimensions + 1))
        bundles[lang_indices, sums["place"].to_numpy()] = sums["value"].to_numpy()
        return cls(tuple(languages), bundles[:, :-1], bundles[:, -1], seed)

    def identify(self, text: Column | str) -> Column:
        """Classify each full text, returning a struct of ``lang``, ``score`` and ``likeness``.

        The score is the cosine similarity, clipped to [0, 1]. The likeness is close to 1 for a
        typical text of any length.

        Ties are broken by language name. Null texts and texts without letters return ``und`` with
        score and likeness 0, as do all texts if the model has no languages.
        """
        labels = pa.array([*self.languages, UNDETERMINED])
        seed = self.seed
        lang_weights = self.weights
        lang_norms = np.linalg.norm(self.prototypes, axis=1)
        unit_prototypes = self.prototypes / lang_norms[:, None]
        dimensions = self.prototypes.shape[1]

        def classify_batch(texts: Texts) -> pa.Array:
            predictions = np.full(len(texts), len(unit_prototypes))
            scores = np.zeros(len(texts))
            alphabet, rows, trigrams, weights = _extract_trigrams(texts)
            bundles = _bundle(
                alphabet, rows, trigrams, weights, len(texts), dimensions, seed
            )
            norms = np.linalg.norm(bundles, axis=1)
            expected = np.ones(len(texts))
            if len(unit_prototypes) and (valid := norms > 0).any():
                cosines = bundles[valid] @ unit_prototypes.T / norms[valid, None]
                best = cosines.argmax(axis=1)
                text_weights = np.bincount(rows, weights, len(texts))[valid]
                predictions[valid], scores[valid] = best, cosines.max(axis=1).clip(0, 1)
                expected[valid] = _expected_cosines(
                    text_weights, norms[valid], lang_weights[best], lang_norms[best]
                )
            fields = [
                labels.take(predictions),
                scores.round(9),
                (scores / expected).round(9),
            ]
            return pa.StructArray.from_arrays(fields, ["lang", "score", "likeness"])

        @F.arrow_udf("struct<lang: string, score: double, likeness: double>")
        def identify_language(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    *map(
                        classify_batch,
                        iter_text_batches(texts, max_rows=_TEXT_BATCH_SIZE),
                    )
                ]
            )

        return identify_language(text)


def letter_signs(code_points: np.ndarray, dimensions: int, seed: int) -> np.ndarray:
    """Return each letter's random bipolar vector as sign bits, where 1 encodes -1."""
    keys = mix64(code_points.astype(np.uint64) + np.uint64((seed + 1) << 32))
    hashes = mix64(
        keys[:, None] + np.arange(dimensions // 64, dtype=np.uint64) * GOLDEN_RATIO_64
    )
    return np.unpackbits(hashes.view(np.uint8), axis=1)


def _expected_cosines(
    weights: np.ndarray,
    norms: np.ndarray,
    other_weights: np.ndarray,
    other_norms: np.ndarray,
) -> np.ndarray:
    """Estimate the cosine similarity of two same-language bundles from their weights and norms.

    The expected inner product is the product of their total weights and the trigram collision
    probability.
    """
    collision_prob = (norms**2 + other_norms**2) / (weights**2 + other_weights**2)
    return np.minimum(
        collision_prob * weights * other_weights / (norms * other_norms), 1
    )


def _language_bundles(
    batch: pa.RecordBatch, dimensions: int, seed: int
) -> pa.RecordBatch:
    """Compute each language's bundle, with its total weight appended as the last element.

    Bundling is linear, so trigram weights are summed per language before any vectors are built.
    """
    labels = batch["lang"].dictionary_encode()
    codes = labels.indices.to_numpy()
    bundles = np.zeros((len(labels.dictionary), dimensions + 1))
    for code in range(len(bundles)):
        for texts in iter_text_batches(
            batch["text"].filter(codes == code), max_rows=_TEXT_BATCH_SIZE
        ):
            alphabet, rows, trigrams, weights = _extract_trigrams(texts)
            starts = run_offsets(trigrams)[:-1]
            aggregated = (
                0 * rows[starts],
                trigrams[starts],
                np.add.reduceat(weights, starts),
            )
            bundle = _bundle(alphabet, *aggregated, 1, dimensions, seed)
            bundles[code] += np.append(bundle, weights.sum())
    offsets = np.arange(len(bundles) + 1) * bundles.shape[1]
    vectors = list_array(bundles.ravel().astype(np.int64), offsets)
    return pa.record_batch({"lang": labels.dictionary, "bundle": vectors})


def _extract_trigrams(
    texts: Texts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the alphabet and the row index, id and weight of each text's distinct trigrams.

    A trigram id encodes its three letter indices in base ``len(alphabet)``. The result is sorted by
    trigram id.
    """
    raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    padded = [f" {raw_text.decode(errors='replace')} " for raw_text in raw_texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    observed = np.flatnonzero(np.bincount(code_points))
    normalized = [
        ord(c.lower()[0]) if c.isalpha() else _SPACE
        for c in map(chr, observed.tolist())
    ]
    alphabet, letter_indices = np.unique([_SPACE, *normalized], return_inverse=True)
    dtype = np.uint32 if len(alphabet) ** 3 * _TEXT_BATCH_SIZE <= 1 << 32 else np.uint64
    index_lookup = np.zeros(code_points.max(initial=0) + 1, dtype)
    index_lookup[observed] = letter_indices[1:]

    char_ids = index_lookup.take(code_points)
    offsets = lengths_to_offsets(np.array([*map(len, padded)], np.int64))
    keep_mask = char_ids != 0
    keep_mask[1:] |= char_ids[:-1] != 0
    keep_mask[offsets[:-1]] = True
    char_ids = char_ids[keep_mask]
    rows = offsets_to_row_indices(offsets).astype(dtype)[keep_mask]

    trigram_ids = (char_ids[:-2] * len(alphabet) + char_ids[1:-1]) * len(
        alphabet
    ) + char_ids[2:]
    keys = (trigram_ids * _TEXT_BATCH_SIZE + rows[2:])[rows[:-2] == rows[2:]]
    keys, counts = np.unique(keys, return_counts=True)
    trigrams, rows = np.divmod(keys.astype(np.int64), _TEXT_BATCH_SIZE)
    return alphabet, rows, trigrams, np.rint(np.sqrt(counts))


def _bundle(
    alphabet: np.ndarray,
    rows: np.ndarray,
    trigrams: np.ndarray,
    weights: np.ndarray,
    n_rows: int,
    dimensions: int,
    seed: int,
) -> np.ndarray:
    """Compute the weighted sum of trigram vectors for each row."""
    signs = letter_signs(alphabet, dimensions, seed).view(np.int8)
    rotated = [np.roll(1 - 2 * signs, shift, axis=1) for shift in (2, 1, 0)]
    offsets = run_offsets(trigrams)
    bundles = np.zeros((n_rows, dimensions))
    for start in range(0, len(offsets) - 1, _TRIGRAM_BATCH_SIZE):
        batch_offsets = offsets[start : start + _TRIGRAM_BATCH_SIZE + 1]
        first, second, third = np.unravel_index(
            trigrams[batch_offsets[:-1]], (len(alphabet),) * 3
        )
        trigram_vectors = rotated[0][first] * rotated[1][second] * rotated[2][third]
        entries = slice(batch_offsets[0], batch_offsets[-1])
        weight_matrix = np.zeros((n_rows, len(trigram_vectors)), np.float32)
        weight_matrix[rows[entries], offsets_to_row_indices(batch_offsets)] = weights[
            entries
        ]
        bundles += weight_matrix @ trigram_vectors.astype(np.float32)
    return bundles

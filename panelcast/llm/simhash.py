"""Near-duplicate detection by Hamming distance between 64-bit SimHashes (Charikar, 2002).

Texts are read once and never shuffled. Fingerprints are deduplicated, and each distinct one is
stored in one bucket per part of its bits. ``pigeonhole`` uses corpus-wide statistics to choose the
buckets that each fingerprint must probe. Every candidate pair is verified on all 64 bits.

Skewed buckets are split into *tiles* with a bounded number of stored fingerprints and probes. When
only connected components are needed, a task emits one edge per fingerprint, regardless of how many
pairs it verified.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm import pigeonhole
from panelcast.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    iter_batch_slices,
)
from panelcast.llm.components import connected_components
from panelcast.llm.pigeonhole import (
    BITS,
    PIECE_BITS,
    ProbePlan,
    bit_matrix,
    piece_values,
)
from panelcast.llm.scratch import materialize
from panelcast.llm.text import lower_ascii

SHINGLE_WORDS = 3
TILE_ROWS = 1024

_WORD = r"[^\x20\x09-\x0D]+"
_VALUE_BATCH_SIZE = 1 << 18
_TEXT_BATCH_SIZE = 1 << 10

Batches = Iterator[pa.RecordBatch]


def compute_simhashes(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the ``doc_id`` and SimHash ``fingerprint`` of each row.

    A-Z are lowercased, and every shingle of ``width`` words in the full text is hashed with XXH64
    (seed 42), including duplicates. A fingerprint bit is set if it is set in more than half of the
    hashes. A text with fewer than ``width`` words forms a single shingle, and a text that is null
    or has no words gets fingerprint 0. Other columns are ignored.
    """
    if width < 1:
        raise ValueError("width must be positive")

    def shingle_hash(start: Column) -> Column:
        return F.xxhash64(
            F.concat_ws(" ", *(F.get("words", start + n) for n in range(width)))
        )

    @F.arrow_udf("long")
    def majority_bits(hashes: pa.Array) -> pa.Array:
        return pa.array(_majority_bits(hashes))

    words = F.regexp_extract_all(lower_ascii(docs[text_column]), F.lit(_WORD), 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - width, F.lit(0)))
    hashes = F.when(F.size("words") > 0, F.transform(starts, shingle_hash))
    return docs.select(docs[id_column].alias("doc_id"), words.alias("words")).select(
        "doc_id", majority_bits(hashes).alias("fingerprint")
    )


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


class HammingJoin:
    """Similarity self-join of rows whose 64-bit fingerprints differ in at most ``distance`` bits.

    Rows with a null id or fingerprint are dropped, and fingerprint 0 gets no special treatment.
    Rows with duplicate ids are treated as separate documents. Other columns are ignored, and empty
    input produces empty results.

    ``parts`` defaults to a value derived from the corpus size. A tile holds about ``tile_rows``
    stored fingerprints and the same number of probes. Neither setting affects the results.
    """

    def __init__(
        self,
        docs: DataFrame,
        distance: int = 3,
        *,
        id_column: str = "doc_id",
        fingerprint_column: str = "fingerprint",
        parts: int | None = None,
        tile_rows: int = TILE_ROWS,
    ):
        if (
            not 0 <= distance < BITS
            or not (parts is None or 1 <= parts <= BITS)
            or tile_rows < 1
        ):
            raise ValueError("distance, parts or tile_rows is out of range")
        rows = docs.select(
            docs[id_column].cast("long").alias("doc_id"),
            docs[fingerprint_column].cast("long").alias("fingerprint"),
        )
        self._rows = materialize(rows).dropna()
        self._firsts = materialize(
            self._rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
        )
        self._tile_rows = tile_rows
        self.plan = _plan_probes(self._firsts.select("fingerprint"), distance, parts)

    def pairs(self) -> DataFrame:
        """Return ``left``, ``right`` and ``distance`` for each match between distinct fingerprints.

        ``left`` is the smaller as a signed integer. Use ``classes`` to map fingerprints to rows.
        """
        distance = self.plan.distance

        def emit_pairs(batches: Batches) -> Batches:
            for batch in _align_batches_to_tiles(batches):
                for pair_indices in _verify_candidates(batch, distance):
                    columns = [
                        batch["fingerprint"].take(indices) for indices in pair_indices
                    ]
                    yield pa.record_batch(columns, ["left", "right"])

        pairs = self._tiles().mapInArrow(emit_pairs, "left long, right long").distinct()
        return pairs.withColumn(
            "distance", F.bit_count(F.col("left").bitwiseXOR(F.col("right")))
        )

    def classes(self) -> DataFrame:
        """Return each row's ``doc_id``, ``fingerprint`` and the minimum id in its component."""
        distance = self.plan.distance

        def emit_edges(batches: Batches) -> Batches:
            for batch in _align_batches_to_tiles(batches):
                yield _spanning_links(batch, distance)

        roots = connected_components(
            self._tiles().mapInArrow(emit_edges, "left long, right long")
        )
        roots = roots.withColumnRenamed("node", "fingerprint")
        joined = self._firsts.join(roots.hint("merge"), "fingerprint", "left")
        members = materialize(
            joined.withColumn("root", F.coalesce("root", "fingerprint"))
        )
        labels = materialize(
            members.groupBy("root").agg(F.min("first_id").alias("component_id"))
        )
        labeled = members.join(labels.hint("merge"), "root")
        return self._rows.join(labeled.hint("merge"), "fingerprint").select(
            "doc_id", "fingerprint", "component_id"
        )

    def _tiles(self) -> DataFrame:
        """Partition entries by tile and sort them by fingerprint, with probes first on ties."""
        entries = _build_bucket_entries(self._firsts.select("fingerprint"), self.plan)
        is_probe = F.col("is_probe")
        sides = {"stored_cuts": ~is_probe, "probe_cuts": is_probe}
        splits = (
            F.ceil(F.count_if(side) / self._tile_rows).alias(n)
            for n, side in sides.items()
        )
        skewed_buckets = (
            entries.groupBy("bucket").agg(*splits).where(F.greatest(*sides) > 1)
        )

        def explode_salts(side: str) -> Column:
            """Salt the rows of ``side`` by hash, and replicate the other side across all salts."""
            num_salts = F.greatest(side, F.lit(1))
            salt = F.array(F.pmod(F.xxhash64("fingerprint"), num_salts))
            return F.explode(
                F.when(sides[side], salt).otherwise(F.sequence(F.lit(0), num_salts - 1))
            )

        # Set the partition count explicitly, as a tile's size in bytes understates its compute cost.
        num_partitions = int(
            entries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return (
            entries.join(materialize(skewed_buckets), "bucket", "left")
            .withColumn("row", explode_salts("stored_cuts"))
            .withColumn("column", explode_salts("probe_cuts"))
            .select(
                F.xxhash64("bucket", "row", "column").alias("tile"),
                "fingerprint",
                is_probe,
            )
            .repartition(num_partitions, "tile")
            .sortWithinPartitions("tile", "fingerprint", is_probe.desc())
        )


def deduplicate_by_simhash(
    docs: DataFrame,
    distance: int = 3,
    width: int = SHINGLE_WORDS,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate cluster, preserving all columns.

    Texts that are null or have no words are duplicates of each other. Rows that share an id are all
    kept if that id is the smallest in any of their clusters, and rows with a null id are always
    kept. Empty input produces an empty result.
    """
    fingerprints = compute_simhashes(
        docs, width, id_column=id_column, text_column=text_column
    )
    is_canonical = F.bool_or(F.col("doc_id") == F.col("component_id")).alias("leads")
    ids = (
        HammingJoin(fingerprints, distance)
        .classes()
        .groupBy("doc_id")
        .agg(is_canonical)
    )
    duplicate_ids = materialize(ids.where("NOT leads").select("doc_id"))
    return docs.join(
        duplicate_ids, docs[id_column] == duplicate_ids["doc_id"], "left_anti"
    )


def _majority_bits(hashes: pa.ListArray) -> np.ndarray:
    """Compute the bitwise majority of each text's hashes from histograms of their byte values."""
    sizes = hashes.value_lengths().fill_null(0).to_numpy()
    offsets = lengths_to_offsets(sizes)
    hash_bytes = hashes.flatten().to_numpy().view(np.uint8).reshape(-1, 8)
    byte_to_bits = bit_matrix(np.arange(256))[:, :8].astype(float)
    votes = np.zeros((len(sizes), 8, 8))
    for batch_slice in iter_batch_slices(offsets, _VALUE_BATCH_SIZE, _TEXT_BATCH_SIZE):
        bounds = offsets[batch_slice.start : batch_slice.stop + 1]
        bin_offsets = 256 * offsets_to_row_indices(bounds)
        for byte_index, values in enumerate(hash_bytes[bounds[0] : bounds[-1]].T):
            counts = np.bincount(
                bin_offsets + values, minlength=256 * (len(bounds) - 1)
            )
            votes[batch_slice, byte_index] = counts.reshape(-1, 256) @ byte_to_bits
    is_set = 2 * votes.reshape(-1, BITS) > sizes[:, None]
    return np.packbits(is_set, axis=1, bitorder="little").view(np.int64).ravel()


def _unsigned_fingerprints(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _plan_probes(
    fingerprints: DataFrame, distance: int, part_count: int | None
) -> ProbePlan:
    """Build a probe plan from bit correlations and piece histograms of all distinct fingerprints."""

    def compute_bit_moments(values: np.ndarray) -> np.ndarray:
        signs = 2.0 * bit_matrix(values) - 1
        products = signs.T @ signs
        np.fill_diagonal(products, signs.sum(axis=0))
        return products

    total = fingerprints.count()
    parts = pigeonhole.group_bits(
        _summed(fingerprints, compute_bit_moments) / max(total, 1),
        part_count or pigeonhole.choose_part_count(total, distance),
    )

    def compute_histograms(values: np.ndarray) -> np.ndarray:
        by_piece = piece_values(values, parts)
        return np.stack(
            [np.bincount(piece, minlength=1 << PIECE_BITS) for piece in by_piece]
        )

    return ProbePlan.of(parts, distance, _summed(fingerprints, compute_histograms))


def _summed(
    fingerprints: DataFrame, stats_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``stats_fn`` over all batches. It must return an integer-valued array of fixed shape."""
    zeros = stats_fn(np.zeros(0, np.uint64)).astype(np.int64)

    def aggregate_partition(batches: Batches) -> Batches:
        sums = (
            sum((stats_fn(_unsigned_fingerprints(batch)) for batch in batches), zeros)
            .astype(np.int64)
            .ravel()
        )
        yield pa.record_batch(
            [np.flatnonzero(sums), sums[sums != 0]], ["place", "value"]
        )

    sparse_sums = fingerprints.mapInArrow(aggregate_partition, "place long, value long")
    sparse_sums = (
        sparse_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    )
    sums = zeros.copy()
    sums.put(sparse_sums["place"].to_numpy(), sparse_sums["value"].to_numpy())
    return sums


def _build_bucket_entries(fingerprints: DataFrame, plan: ProbePlan) -> DataFrame:
    """Expand each fingerprint into one row per ``bucket`` it is stored in and one per probe."""

    def emit_entries(batches: Batches) -> Batches:
        for batch in batches:
            for part, values, entry_fingerprints, is_probe in plan.entries(
                _unsigned_fingerprints(batch)
            ):
                columns = {
                    "part": np.full(len(values), part),
                    "value": values.view(np.int64),
                    "fingerprint": entry_fingerprints.view(np.int64),
                    "is_probe": np.full(len(values), is_probe),
                }
                yield pa.record_batch(columns)

    schema = "part long, value long, fingerprint long, is_probe boolean"
    return fingerprints.mapInArrow(emit_entries, schema).select(
        F.xxhash64("part", "value").alias("bucket"), "fingerprint", "is_probe"
    )


def _align_batches_to_tiles(batches: Batches) -> Batches:
    """Rebatch sorted input so that no tile spans two batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        tiles = rows["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        pending = [rows[last_tile_start:]]
        yield rows[:last_tile_start]
    yield from pending


def _verify_candidates(
    batch: pa.RecordBatch, distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of (stored, probe) pairs that differ in at most ``distance`` bits.

    Each probe is compared only with the smaller stored fingerprints in its tile.
    """
    tiles = batch["tile"].to_numpy()
    values = _unsigned_fingerprints(batch)
    is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)
    probes = np.flatnonzero(is_probe)
    stored = np.flatnonzero(~is_probe)
    starts = np.searchsorted(tiles[stored], tiles[probes])
    counts = np.searchsorted(stored, probes) - starts
    for chunk in iter_batch_slices(lengths_to_offsets(counts), _VALUE_BATCH_SIZE):
        left = stored[concat_ranges(starts[chunk], counts[chunk])]
        right = probes[chunk].repeat(counts[chunk])
        is_match = np.bitwise_count(values[left] ^ values[right]) <= distance
        yield left[is_match], right[is_match]


def _spanning_links(batch: pa.RecordBatch, distance: int) -> pa.RecordBatch:
    """Use union-find to link each fingerprint to the smallest in its component within the batch."""
    distinct, nodes = np.unique(batch["fingerprint"].to_numpy(), return_inverse=True)
    roots = np.arange(len(distinct))
    for edges in _verify_candidates(batch, distance):
        edges = roots[nodes[np.stack(edges)]]
        while (edges := edges[:, edges[0] != edges[1]]).size:
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while (roots[roots] != roots).any():
                roots = roots[roots]
            edges = roots[edges]
    is_child = roots != np.arange(len(roots))
    return pa.record_batch(
        [distinct[roots[is_child]], distinct[is_child]], ["left", "right"]
    )

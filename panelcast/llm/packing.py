"""Best-fit decreasing bin packing of documents into variable-length training sequences.

Chunks are processed longest first. Each is assigned to the open sequence with the least remaining
space that fits it, regardless of that sequence's capacity. If none fits, a new sequence is opened
with the cheapest sufficient capacity. Finally, every sequence is downsized to the cheapest
capacity that fits its contents.

Short sequences are cheap to open but cause fragmentation. Packing is therefore repeated with an
increasing minimum capacity for new sequences, leaving smaller capacities for downsizing only, and
the cheapest result is kept. It never costs more than best-fit packing with any single capacity
that fits every chunk.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import list_array, lengths_to_offsets
from panelcast.llm.scratch import materialize

_SEQUENCE_SCHEMA = (
    "sequence_id long, capacity long, n_tokens long, doc_ids array<long>, starts array<long>, "
    "lengths array<long>"
)


def training_costs(
    capacities: Sequence[int], model_width: int = 4096
) -> dict[int, float]:
    """Estimate the transformer compute cost of one sequence of each length, in token equivalents.

    Dense layers have a fixed cost per token, including padding. Causal attention adds a fraction
    ``length / (12 * model_width)`` of that cost.
    """
    return {length: length * (1 + length / (12 * model_width)) for length in capacities}


def pack_sequences(
    docs: DataFrame,
    length: Column,
    costs: Mapping[int, float],
    *,
    id_column: str = "doc_id",
    group_pieces: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Pack all document tokens into sequences. ``costs`` maps each allowed capacity to its cost.

    Returns one row per sequence: ``sequence_id``, ``capacity``, ``n_tokens``, and the parallel
    arrays ``doc_ids``, ``starts`` (token offset within the document) and ``lengths`` describing its
    chunks. Only documents longer than the maximum capacity are split, into full-length chunks and
    a remainder.

    Chunks are partitioned by a seeded hash into groups of about ``group_pieces`` that are packed
    independently, which avoids skew by source or length. The hash also breaks ties, so the result
    is deterministic regardless of input partitioning.

    Documents with a null or non-positive length are skipped. Rows with a null or duplicate id are
    treated as separate documents. Other columns are ignored, and empty input produces no sequences.
    """
    if not costs or min(costs) < 1:
        raise ValueError("Give at least one capacity, and only positive ones")
    costs, max_len = dict(costs), max(costs)
    sizes = docs.select(docs[id_column].cast("long"), length.cast("long")).toDF(
        "doc_id", "total"
    )
    total = F.col("total")
    chunks = (
        materialize(sizes)
        .where(total > 0)
        .withColumn("start", F.explode(F.sequence(F.lit(0), total - 1, F.lit(max_len))))
        .select(
            "doc_id",
            "start",
            F.least(total - F.col("start"), F.lit(max_len)).alias("length"),
        )
    )
    n_groups = ceil(chunks.count() / group_pieces) or 1

    def pack_group(key, table):
        table = table.sort_by([("length", "descending"), ("draw", "ascending")])
        assignments, capacities = pack_lengths(table["length"].to_numpy(), costs)
        table = table.take(np.argsort(assignments, kind="stable"))
        offsets = lengths_to_offsets(np.bincount(assignments))
        columns = {
            "sequence_id": np.arange(len(capacities)) * n_groups + key[0].as_py(),
            "capacity": capacities,
            "n_tokens": np.add.reduceat(table["length"].to_numpy(), offsets[:-1]),
        }
        for name in "doc_id", "start", "length":
            columns[f"{name}s"] = list_array(table[name].combine_chunks(), offsets)
        return pa.table(columns)

    # Count and number duplicate rows so that each copy gets its own hash.
    counts = chunks.groupBy(*chunks.columns).agg(F.count("*").alias("repeats"))
    return (
        counts.withColumn("repeat", F.explode(F.sequence(F.lit(1), "repeats")))
        .select(
            *chunks.columns,
            F.xxhash64(F.lit(seed), *chunks.columns, "repeat").alias("draw"),
        )
        .withColumn("group", F.pmod("draw", F.lit(n_groups)).cast("int"))
        .repartitionById(n_groups, "group")
        .groupBy("group")
        .applyInArrow(pack_group, _SEQUENCE_SCHEMA)
    )


def pack_lengths(
    lengths: np.ndarray, costs: Mapping[int, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's sequence index and each sequence's capacity.

    ``lengths`` must be sorted in descending order.
    """
    capacities = np.array(sorted(costs))
    bin_costs = np.array([costs[capacity] for capacity in capacities.tolist()], float)
    suffix_argmin = np.array(
        [i + bin_costs[i:].argmin() for i in range(len(bin_costs))]
    )

    def find_cheapest(n_tokens: np.ndarray) -> np.ndarray:
        return suffix_argmin[np.searchsorted(capacities, n_tokens)]

    packings = []
    for min_len in np.unique(capacities[suffix_argmin]):
        assignments = _best_fit(
            lengths, capacities[find_cheapest(np.maximum(lengths, min_len))]
        )
        packings.append((assignments, find_cheapest(np.bincount(assignments, lengths))))
    assignments, capacity_indices = min(
        packings, key=lambda packing: bin_costs[packing[1]].sum()
    )
    return assignments, capacities[capacity_indices]


def _best_fit(lengths: np.ndarray, initial_capacities: np.ndarray) -> np.ndarray:
    """Assign each chunk to the best-fitting open sequence, or open one at its initial capacity."""
    open_bins: list[tuple[int, int]] = []
    assignments, n_bins = [], 0
    for length, capacity in zip(lengths.tolist(), initial_capacities.tolist()):
        best_idx = bisect_left(open_bins, (length, 0))
        if best_idx < len(open_bins):
            remaining, bin_id = open_bins.pop(best_idx)
        else:
            remaining = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        if remaining > length:
            insort(open_bins, (remaining - length, bin_id))
        assignments.append(bin_id)
    return np.array(assignments, np.int64)

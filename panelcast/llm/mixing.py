"""Mix sources according to target weights, using subset sum to fit each token budget.

Each source is first repeated for as many full passes as fit in its target. To fill the remaining
budget, documents are counted by exact length, a bounded knapsack sets a quota for each length, and
documents are sampled in seeded order up to that quota. A task only processes the counts of one
source at a time, so this scales to any number of sources, such as one per host in a web crawl.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.knapsack import fit_budget
from panelcast.llm.scratch import materialize
from panelcast.operators.ordering import running_totals

_SALT_BUCKET_ROWS = 256


def plan_mix(
    docs: DataFrame,
    size: Column,
    weights: Mapping[str | None, float] | Sequence[float],
    budget_share: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    *,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    ``weights`` is either a mapping from source to weight (0 for unlisted sources) or a sequence
    assigned round-robin to the sources in name order. The total budget is ``budget_share`` of the
    corpus size. Each target is capped at ``max_repeats`` times the source's size, and the excess is
    redistributed to the other sources by weight.

    Returns one row per input row with ``doc_id``, ``size``, ``source_size``, the source's
    ``target``, ``taken`` (size times copies), ``copies`` and ``source``. The result is
    deterministic regardless of partitioning.

    Null is treated as a regular source and sorts last. A null or negative size counts as 0, and
    such documents are never selected. Rows with a null or duplicate id are treated as separate
    documents. Other columns are ignored, and empty input produces an empty plan.
    """
    if budget_share < 0 or max_repeats < 1:
        raise ValueError(
            "budget_share must not be negative, and max_repeats must be positive"
        )
    doc_sizes = materialize(
        docs.select(
            docs[id_column].alias("doc_id"),
            docs[source_column].alias("source"),
            F.greatest(size, F.lit(0)).cast("long").alias("size"),
        )
    )
    # Wrap the source in a struct to make the join key null-safe.
    doc_sizes = doc_sizes.select("doc_id", F.struct("source").alias("key"), "size")
    size_counts = doc_sizes.groupBy("key", "size").agg(F.count("*").alias("n_docs"))
    tokens = F.col("size") * F.col("n_docs")
    sources = size_counts.groupBy("key").agg(F.sum(tokens).alias("source_size"))
    targets = _with_targets(sources, weights, budget_share, max_repeats)

    def allocate_quotas(counts):
        return _allocate_source_quotas(counts, max_repeats, seed)

    with_targets = size_counts.join(targets.hint("merge"), "key")
    schema = with_targets.withColumns(
        dict.fromkeys(["passes", "quota"], F.col("size"))
    ).schema
    quotas = materialize(
        with_targets.groupBy("key").applyInArrow(allocate_quotas, schema)
    )
    extra_copy = (F.col("place") < F.col("quota")).cast("long")
    copies = F.when(F.col("size") > 0, F.col("passes") + extra_copy).otherwise(0)
    # Avoid a broadcast join: quotas grow with sources and lengths, even if they are small on disk.
    with_quotas = doc_sizes.join(quotas.hint("merge"), ["key", "size"])
    return _with_seeded_ranks(with_quotas, seed).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.cast("int").alias("copies"),
        "key.source",
    )


def apply_mix(docs: DataFrame, plan: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Replicate each row of ``docs`` according to its copy count in the plan.

    Rows with a null id cannot be joined to the plan and are dropped. Rows that share an id all use
    the minimum copy count for that id, so duplicates cannot push a source over its target. All
    columns are preserved regardless of their names, and an empty input or plan produces no rows.
    """
    copy_counts = plan.groupBy(F.col("doc_id").alias("id")).agg(
        F.min("copies").alias("copies")
    )
    return (
        docs.select(docs[id_column].alias("id"), F.struct("*").alias("row"))
        .join(copy_counts, "id")
        .select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
        .select("row.*")
    )


def _with_targets(
    sources: DataFrame,
    weights: Mapping | Sequence,
    budget_share: float,
    max_repeats: int,
) -> DataFrame:
    """Add each source's 0-based index in name order and its target ``min(cap, level * weight)``."""
    name = F.col("key.source")
    index_columns = {"place": F.monotonically_increasing_id(), "sources": F.lit(1)}
    sorted_sources = materialize(
        sources.orderBy(name.asc_nulls_last()).withColumns(index_columns)
    )
    source_idx = F.col("sources_before")
    if isinstance(weights, Mapping):
        cases = [
            F.when(name.eqNullSafe(source), float(value))
            for source, value in weights.items()
        ]
        weight = F.coalesce(*cases, F.lit(0.0))
    else:
        weight = F.get(
            F.lit([*map(float, weights)]), (source_idx % len(weights)).cast("int")
        )
    weighted = materialize(
        running_totals(sorted_sources, [], "place", ["sources"]).select(
            "key", source_idx.alias("source_no"), "source_size", weight.alias("weight")
        )
    )
    cap = F.col("source_size") * max_repeats
    allocation = _solve_water_filling(weighted, cap, budget_share) * F.col("weight")
    return weighted.withColumn("target", F.least(cap.cast("double"), allocation)).drop(
        "weight"
    )


def _solve_water_filling(sources: DataFrame, cap: Column, budget_share: float) -> float:
    """Find the target per unit of weight, redistributing excess until no new source is capped."""
    # Use decimals so that the sum does not depend on aggregation order.
    weight = F.col("weight").cast("decimal(38, 18)")
    level = 0.0
    while True:
        is_capped = cap <= level * F.col("weight")
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)).cast("double"),
        ).first()
        if (
            not uncapped_weight
            or (
                next_level := (budget_share * total_size - capped_size)
                / uncapped_weight
            )
            <= level
        ):
            return level
        level = next_level


def _allocate_source_quotas(counts: pa.Table, max_repeats: int, seed: int) -> pa.Table:
    counts = counts.sort_by("size")
    lengths = counts["size"].to_numpy()
    n_docs = counts["n_docs"].to_numpy()
    source_size = counts["source_size"][0].as_py()
    target = min(round(counts["target"][0].as_py()), max_repeats * source_size)
    passes, remaining_budget = divmod(target, max(source_size, 1))
    quotas = np.zeros_like(n_docs)
    nonempty = lengths > 0
    quotas[nonempty] = fit_budget(
        lengths[nonempty], n_docs[nonempty], remaining_budget, seed
    )
    counts = counts.append_column("passes", [np.full(len(quotas), passes)])
    return counts.append_column("quota", [quotas])


def _with_seeded_ranks(df: DataFrame, seed: int) -> DataFrame:
    """Add a 0-based rank within each source and length, in seeded random order.

    A single length may cover most of the corpus, so groups are salted to avoid skew and each salt
    bucket is ranked separately.
    """
    doc_hash = F.xxhash64(F.lit(seed), "doc_id")
    salt = F.pmod(doc_hash, F.ceil(F.col("n_docs") / _SALT_BUCKET_ROWS)).cast("int")
    keys = ["source_no", "size", "slice"]
    df = df.withColumn("slice", salt)
    bucket_sizes = df.groupBy(*keys).agg(F.count("*").alias("rows"))
    offsets = running_totals(bucket_sizes, keys[:2], "slice", ["rows"]).select(
        *keys, "rows_before"
    )
    local_rank = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(doc_hash, "doc_id")) - 1
    )
    return df.join(offsets, keys).withColumn("place", F.col("rows_before") + local_rank)

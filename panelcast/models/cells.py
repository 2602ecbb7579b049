"""Aggregate training rows into cells and run the Spark jobs that fit trees on them.

Trees only compare features with thresholds, so rows that share all feature bins form one cell. All
rows are used, but with the standard features the cell count is bounded by dates, steps, brands and
sales bins, regardless of the number of offices. Only the aggregation scales with the input size.

Brands that share all other bins are pivoted into one row (a "day"), with one array slot per
distinct combination of brand features (a "kind").
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from math import ceil, inf
from operator import add, and_
from threading import RLock

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.domain import BRAND_GROUPS, BRANDS, CALENDAR_FEATURES
from panelcast.models import cell_trees, split_grid
from panelcast.operators.ordering import running_totals
from panelcast.sources.folders import materialize

# Pickle the boosting modules by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(cell_trees)
cloudpickle.register_pickle_by_value(split_grid)

# Enough candidate thresholds for a tree to isolate any day of the year.
MAX_BINS = 384
SLOTS_PER_BLOCK = 1_500_000

# Fits up to this size (about 700 MB at runtime) run as a single task instead of one job per tree
# level. Aggregation is still distributed, and a hyperparameter search runs its fits concurrently.
_SLOTS_PER_FIT = 48_000_000
# Approximate memory overhead of one day's bins, in slots.
_SLOTS_FOR_BINS = 5
_BRAND_FEATURES = {"brand", *(f"is_{group}" for group in BRAND_GROUPS)}
# A family's joint cardinality is at most the number of brands or dates, so count rows once for it.
_FAMILIES = dict.fromkeys(_BRAND_FEATURES, "brand") | dict.fromkeys(
    CALENDAR_FEATURES, "calendar"
)
# Features with at most this many thresholds have one value per bin, so they skip bucketizing.
_FEW_VALUES = 32
# Above this cardinality, adjacent values are merged into ranges before thresholds are chosen.
_MAX_RUNS = 50_000
# Re-cache residuals every _TREES_PER_CACHE trees and reset their lineage every _LINEAGE caches.
_TREES_PER_CACHE = 4
_LINEAGE = 16


class Cells:
    """Rows aggregated into cells. Derived values are computed lazily and cached under a lock."""

    def __init__(self, rows: DataFrame, features: Sequence[str], slots_per_block: int):
        """``rows`` must have one double column for each of ``features``, followed by the label."""
        self.features = list(features)
        self._slots_per_block = slots_per_block
        self._columns = [f"x{index}" for index in range(len(features))]
        self._rows = rows.toDF(*self._columns, "label")
        self._lock, self._known = RLock(), {}

    @property
    def thresholds(self) -> list[np.ndarray]:
        """Ascending candidate thresholds per feature. Values at or below a threshold go left."""
        return self._once("thresholds", self._find_thresholds)

    @property
    def labels(self) -> tuple[int, float | None, float | None]:
        """The row count, and the mean and population variance of the labels."""
        agg_exprs = "count(*)", "avg(label)", "var_pop(label)"
        return self._once(
            "labels", lambda: tuple(self._rows.selectExpr(*agg_exprs).first())
        )

    @property
    def tasks(self) -> int:
        """The number of block partitions, each aggregated by one task."""
        return self._blocks(self).getNumPartitions()

    @property
    def tasks_per_fit(self) -> int:
        """The number of parallel tasks used by one fit."""
        return 1 if self._summed(self)[1] <= _SLOTS_PER_FIT else self.tasks

    def boost(self, features: Sequence[str], options: dict) -> list[dict]:
        """Fit trees on ``features``, with one job per level unless the cells fit in one task."""
        sizes = [len(edges) + 1 for edges in self.thresholds]
        blocks = self._blocks(self)
        feature_ids = [*map(self.features.index, features)]
        if self.tasks_per_fit == 1:
            fit = partial(
                cell_trees.boost_blocks, sizes=sizes, used=feature_ids, options=options
            )
            return blocks.coalesce(1).mapPartitions(fit).collect()
        residuals = _Residuals(blocks, options)
        try:
            return cell_trees.boost(residuals.left_totals, sizes, feature_ids, options)
        finally:
            residuals.release()

    def squared_errors(self, trees: Sequence[dict], train_cells: "Cells") -> np.ndarray:
        """Return these rows' sum of squared errors after each tree fitted on ``train_cells``."""
        error_fn = partial(
            cell_trees.squared_errors, steps=[tree["step"] for tree in trees]
        )
        return self._blocks(train_cells).map(error_fn).reduce(add)

    def _once(self, key: object, compute: Callable):
        with self._lock:
            if key not in self._known:
                self._known[key] = compute()
            return self._known[key]

    def _blocks(self, train_cells: "Cells") -> RDD:
        return self._summed(train_cells)[0]

    def _summed(self, train_cells: "Cells") -> tuple[RDD, int]:
        """Return these rows' blocks, using the bins of ``train_cells``, and their size in slots."""
        key = tuple(edges.tobytes() for edges in train_cells.thresholds)
        return self._once(key, partial(self._sum_blocks, train_cells.thresholds))

    def _find_thresholds(self) -> list[np.ndarray]:
        families = dict.fromkeys(map(_FAMILIES.get, self.features))
        values = reduce(DataFrame.union, map(self._values, families))
        counts = values.groupBy("feature", "low").agg(F.sum("n").alias("n"))
        counts = materialize(counts).withColumn("high", F.col("low"))
        ranges = counts.limit(_MAX_RUNS + 1).toArrow().to_pandas()
        if len(ranges) > _MAX_RUNS:
            ranges = _merge_into_quantile_bins(counts).toArrow().to_pandas()
        if not np.isfinite(ranges[["low", "high"]]).all(axis=None):
            raise ValueError("The features must be finite")
        return [
            _cuts(group.sort_values("low")) for _, group in ranges.groupby("feature")
        ]

    def _values(self, family: str | None) -> DataFrame:
        """Unpivot a family's features into values, each weighted by its row count ``n``."""
        families = enumerate(map(_FAMILIES.get, self.features))
        columns = {
            index: self._columns[index] for index, name in families if name == family
        }
        if family:
            rows = self._rows.groupBy(*columns.values()).agg(F.count("*").alias("n"))
        else:
            rows = self._rows.withColumn("n", F.lit(1))
        structs = ", ".join(
            f"struct({i} AS feature, {col} AS low)" for i, col in columns.items()
        )
        return rows.selectExpr(f"inline(array({structs}))", "n")

    def _sum_blocks(self, thresholds: list[np.ndarray]) -> tuple[RDD, int]:
        """Build blocks deterministically, so the same data gives the same model on any cluster."""
        kind_cols = [
            c
            for c, name in zip(self._columns, self.features)
            if name in _BRAND_FEATURES
        ]
        kinds = sorted(
            map(tuple, self._rows.select(kind_cols).distinct().take(len(BRANDS) + 1))
        )
        if len(kinds) > len(BRANDS):
            kind_cols, kinds = [], [()]
        is_daily = [column not in kind_cols for column in self._columns]
        daily_totals = materialize(self._sum_days(thresholds, kind_cols, kinds))

        def serialize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batches := list(batches):
                table = pa.Table.from_batches(batches)
                daily_values, counts, sums = (
                    table[name]
                    .combine_chunks()
                    .flatten()
                    .to_numpy()
                    .reshape(len(table), -1)
                    .T
                    for name in ("inputs", "counts", "sums")
                )
                feature_iters = iter(np.array(kinds).T), iter(daily_values)
                inputs = [next(feature_iters[daily]) for daily in is_daily]
                partition_id = table["number"][0].as_py()
                sum_squares = table["squares"].to_numpy()
                args = (
                    partition_id,
                    inputs,
                    is_daily,
                    thresholds,
                    counts,
                    sums,
                    sum_squares,
                )
                yield pa.record_batch(
                    {"block": [cloudpickle.dumps(cell_trees.build_block(*args))]}
                )

        num_slots = daily_totals.count() * (len(kinds) + _SLOTS_FOR_BINS)
        blocks = (
            daily_totals.repartition(ceil(num_slots / self._slots_per_block), "inputs")
            .sortWithinPartitions("inputs")
            .withColumn("number", F.spark_partition_id())
            .mapInArrow(serialize_partition, "block binary")
            .rdd.map(lambda row: cloudpickle.loads(row.block))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        blocks.checkpoint()
        blocks.count()
        return blocks, num_slots

    def _sum_days(
        self, thresholds: list[np.ndarray], kind_cols: list[str], kinds: list
    ) -> DataFrame:
        rows = self._rows
        day_cols = [c for c in self._columns if c not in kind_cols]
        kind = F.lit(0)
        for column, edges in zip(self._columns, thresholds, strict=True):
            if column in day_cols and len(edges) > _FEW_VALUES:
                rows = _round_up_to_thresholds(rows, column, edges)
        for index, values in enumerate(kinds[1:], start=1):
            matches = reduce(
                and_, (F.col(column) == v for column, v in zip(kind_cols, values))
            )
            kind = F.when(matches, index).otherwise(kind)
        filters = [f"FILTER (WHERE kind = {index})" for index in range(len(kinds))]
        return (
            rows.withColumn("kind", kind)
            .groupBy(day_cols)
            .agg(
                F.array(*(F.expr(f"count(*) {f}") for f in filters)).alias("counts"),
                F.array(
                    *(F.expr(f"zeroifnull(sum(label) {f})") for f in filters)
                ).alias("sums"),
                F.expr("sum(label * label)").alias("squares"),
            )
            .withColumn("inputs", F.array(*day_cols).cast("array<double>"))
            .drop(*day_cols)
        )


class _Residuals:
    """Manages the cached residual blocks during a distributed fit."""

    def __init__(self, blocks: RDD, options: dict):
        self._first, self._options = blocks, options
        self._blocks = blocks
        self._trees = 0
        self._cached = []

    def left_totals(
        self, steps: list, splits: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Sum left totals in block order, first applying any trees added since the last cache."""
        if len(steps) - self._trees >= _TREES_PER_CACHE:
            if len(steps) % (_TREES_PER_CACHE * _LINEAGE) == 0:
                self._blocks, self._trees = self._first, 0
            updated = self._blocks.map(
                partial(cell_trees.after, steps=steps[self._trees :])
            )
            self._blocks, self._trees = updated.persist(
                StorageLevel.MEMORY_AND_DISK
            ), len(steps)
            self._cached.append(self._blocks)
        pending = steps[self._trees :]
        options = self._options

        def compute_block_totals(block: dict) -> np.ndarray:
            return cell_trees.left_totals(
                cell_trees.after(block, pending), splits, nodes, options
            )

        totals = self._blocks.map(compute_block_totals).reduce(add)
        self.release(keep=1)
        return totals

    def release(self, keep: int = 0) -> None:
        """Unpersist all but the latest ``keep`` residual RDDs."""
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()


def _merge_into_quantile_bins(counts: DataFrame) -> DataFrame:
    """Merge each feature's sorted distinct values into at most ``_MAX_RUNS`` equal-count bins."""
    rank_cols = {"place": F.monotonically_increasing_id(), "values": F.lit(1)}
    ordered = materialize(counts.orderBy("feature", "low").withColumns(rank_cols))
    return (
        running_totals(ordered, ["feature"], "place", ["values"])
        .groupBy("feature", F.expr(f"values_before * {_MAX_RUNS} DIV values_total"))
        .agg(
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.sum("n").alias("n"),
        )
    )


def _cuts(ranges: pd.DataFrame) -> np.ndarray:
    """Return midpoints between adjacent ranges, reduced to equal-frequency bins if too many."""
    low, high, counts = (ranges[name].to_numpy() for name in ("low", "high", "n"))
    midpoints = (high[:-1] + low[1:]) / 2
    if len(midpoints) < MAX_BINS:
        return np.unique(midpoints)
    thresholds = []
    rows_per_bin = counts.sum() / MAX_BINS
    target = rows_per_bin
    for midpoint, cumulative_count in zip(
        midpoints, (counts.cumsum() - counts / 2)[1:]
    ):
        if cumulative_count > target:
            thresholds.append(midpoint)
            target += rows_per_bin
    return np.unique(thresholds)


def _round_up_to_thresholds(
    rows: DataFrame, column: str, thresholds: np.ndarray
) -> DataFrame:
    """Round each value up to the nearest threshold, or to infinity if it exceeds them all."""
    splits = [-inf, *np.nextafter(thresholds, inf).tolist(), inf]
    binned = Bucketizer(splits=splits, inputCol=column, outputCol="bin").transform(rows)
    upper_bounds = F.split(F.lit(" ".join(map(repr, [*thresholds.tolist(), inf]))), " ")
    upper_bound = F.get(upper_bounds.cast("array<double>"), F.col("bin").cast("int"))
    return binned.withColumn(column, upper_bound).drop("bin")

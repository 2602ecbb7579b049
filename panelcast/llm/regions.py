"""Top level of a distributed M-tree: regions with a routing object and a covering radius.

For a query ``q``, a vector within distance ``r`` of a routing object ``c`` scores at most
``dot(q, c) + |q| * r``. Routing objects are chosen from a sample of at most
``MAX_REGIONS * SAMPLE_PER_REGION`` vectors. The radii cover all vectors, so the sample affects
pruning efficiency but never the search results.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import list_array, lengths_to_offsets, concat_ranges
from panelcast.llm.metric_tree import distances, squared_norms
from panelcast.llm.scratch import materialize

MAX_REGIONS = 1024
SAMPLE_PER_REGION = 8

# Relative tolerance used to widen the bounds, well above their floating-point rounding error.
_TOLERANCE = 1e-9
_PROBE_BATCH_SIZE = 1 << 20
_PROBE_SCHEMA = "id long, vector array<double>, trees array<long>"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Regions:
    """Per-region routing objects, covering radii and offsets into the global list of trees."""

    routers: np.ndarray
    radii: np.ndarray
    tree_offsets: np.ndarray

    def first_visits(self, queries: DataFrame) -> DataFrame:
        """Return each query's ``id`` and ``vector``, with the first tree to probe in ``trees``."""

        def route(batches: Batches) -> Batches:
            for batch in batches:
                best_regions = self._scores_and_margins(batch)[0].argmax(axis=1)
                start = self.tree_offsets[best_regions]
                end = self.tree_offsets[best_regions + 1]
                tree_ids = start + batch["id"].to_numpy() % (end - start)
                yield batch.append_column(
                    "trees", list_array(tree_ids, np.arange(len(batch) + 1))
                )

        return queries.mapInArrow(route, _PROBE_SCHEMA)

    def further_visits(self, initial_probes: DataFrame) -> DataFrame:
        """Replace each query's initial tree with all others that may reach its ``needed`` score.

        A null ``needed`` score disables pruning for that query.
        """
        tree_counts = np.diff(self.tree_offsets)
        batch_size = _PROBE_BATCH_SIZE // self.tree_offsets[-1]

        def route_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            initial_tree_ids = batch["trees"].flatten().to_numpy()
            upper_bounds = np.add(*self._scores_and_margins(batch))
            min_scores = batch["needed"].fill_null(-np.inf).to_numpy()
            query_indices, regions = np.nonzero(upper_bounds >= min_scores[:, None])
            tree_ids = concat_ranges(self.tree_offsets[regions], tree_counts[regions])
            query_indices = query_indices.repeat(tree_counts[regions])
            is_unvisited = tree_ids != initial_tree_ids[query_indices]
            offsets = np.searchsorted(
                query_indices[is_unvisited], np.arange(len(batch) + 1)
            )
            columns = [
                batch["id"],
                batch["vector"],
                list_array(tree_ids[is_unvisited], offsets),
            ]
            return pa.record_batch(columns, ["id", "vector", "trees"])

        def route(batches: Batches) -> Batches:
            for batch in batches:
                yield from map(
                    route_batch, pa.table(batch).to_batches(max(batch_size, 1))
                )

        return initial_probes.mapInArrow(route, _PROBE_SCHEMA)

    def _scores_and_margins(
        self, queries: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return query-router scores and the maximum margin by which a region can exceed each."""
        points, routers = _pad_to_same_width(as_matrix(queries["vector"]), self.routers)
        padded_radii = self.radii + _TOLERANCE * (
            self.radii + np.sqrt(squared_norms(routers))
        )
        return (
            points @ routers.T,
            np.sqrt(squared_norms(points))[:, None] * padded_radii,
        )


def partition_into_trees(
    vectors: DataFrame, rows_per_tree: int
) -> tuple[Regions, DataFrame]:
    """Partition (``id``, ``vector``) rows, returning the regions and the rows with a ``tree`` id.

    Each vector is assigned to its nearest routing object. Regions too large for one tree are
    hash-partitioned by id.
    """
    n_regions = min(2 * ceil(vectors.count() / rows_per_tree) - 1, MAX_REGIONS)
    sample = vectors.orderBy(F.hash("id"), "id").limit(
        max(n_regions, 0) * SAMPLE_PER_REGION
    )
    routers = _sample_farthest_points(as_matrix(sample.toArrow()["vector"]), n_regions)

    def assign_regions(batches: Batches) -> Batches:
        for batch in batches:
            points, centres = _pad_to_same_width(as_matrix(batch["vector"]), routers)
            nearest = distances(points, centres).argmin(axis=1)
            router_distances = np.sqrt(squared_norms(points - centres[nearest]))
            yield batch.append_column("region", nearest).append_column(
                "away", router_distances
            )

    schema = "id long, vector array<double>, region long, away double"
    assigned = materialize(vectors.mapInArrow(assign_regions, schema))
    n_trees = np.ones(len(routers), np.int64)
    radii = np.zeros(len(routers))
    region_stats = assigned.groupBy("region").agg(F.count("*"), F.max("away"))
    for region, n_rows, radius in region_stats.collect():
        n_trees[region], radii[region] = ceil(n_rows / rows_per_tree), radius
    regions = Regions(routers, radii, lengths_to_offsets(n_trees))
    offset, count = (
        F.lit(values)[F.col("region")] for values in (regions.tree_offsets, n_trees)
    )
    tree_id = offset + F.pmod(F.xxhash64("id"), count)
    return regions, assigned.select("id", "vector", tree_id.alias("tree"))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack vectors as rows of a zero-padded matrix with at least one trailing zero column."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0) + 1))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _pad_to_same_width(*matrices: np.ndarray) -> list[np.ndarray]:
    width = max(matrix.shape[1] for matrix in matrices)
    return [
        np.pad(matrix, [(0, 0), (0, width - matrix.shape[1])]) for matrix in matrices
    ]


def _sample_farthest_points(points: np.ndarray, count: int) -> np.ndarray:
    """Select up to ``count`` distinct points by farthest-point sampling.

    Returns the origin if ``points`` is empty.
    """
    if not len(points):
        return np.zeros((1, 1))
    selected = [0]
    min_sq_dists = squared_norms(points - points[0])
    while len(selected) < count and min_sq_dists.any():
        selected.append(min_sq_dists.argmax())
        min_sq_dists = np.minimum(
            min_sq_dists, squared_norms(points - points[selected[-1]])
        )
    return points[selected]

"""Exact top-k maximum inner product search over a forest of M-trees.

The inner product is not a metric, so the problem is reduced to Euclidean nearest neighbor search.
Appending one coordinate, ``sqrt(M^2 - |x|^2)`` for a vector and 0 for a query, puts all vectors on
a sphere of radius ``M``. The squared distance is then ``|q|^2 + M^2 - 2 dot(q, x)``, so the nearest
vectors are those with the highest scores.

Each query first searches one tree in its best-matching region. It then searches only the regions
whose covering radius allows a score at least as high as its current k-th best.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from panelcast.llm.metric_tree import PAGE_ENTRIES, MetricTree, squared_norms
from panelcast.llm.regions import as_matrix, partition_into_trees
from panelcast.llm.scratch import materialize

_MATCH_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)
_COGROUP_KEY = ("tree", "turn")
_NO_ID = np.iinfo(np.int64).max
_MAX_COMPONENT = 1e150


def top_k_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tree_rows: int = 8192,
    query_rows: int = 4096,
    page_entries: int = PAGE_ENTRIES,
) -> DataFrame:
    """Return the top ``k`` vectors by inner product for each query.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Vectors are partitioned into trees of at most about ``tree_rows`` rows, even if they are all
    identical. Each task searches one tree for about ``query_rows`` queries at a time and emits at
    most ``k`` rows per query. Scores are doubles and are exact for integers up to 2**53.

    Ties go to the smaller id, and a query with fewer than ``k`` candidates returns them all. A row
    is dropped if its id or vector is null, or if any component is null, non-finite or above 1e150
    in magnitude. Shorter vectors are zero-padded. Rows that share an id are deduplicated, keeping
    the best score. Other columns are ignored, and the result is empty if either input is.
    """
    if k < 1:
        raise ValueError("k must be positive")
    vectors, queries = (
        _select_valid_vectors(df, id_column, vector_column) for df in (vectors, queries)
    )
    regions, tree_vectors = partition_into_trees(vectors, tree_rows)

    def search_group(group):
        points = group.filter(~pc.field("is_query"))
        query_batch = group.filter(pc.field("is_query"))
        if not points.num_rows or not query_batch.num_rows:
            return _MATCH_SCHEMA.empty_table()
        return _search_tree(
            points.sort_by("id"), query_batch, k, skip_own_id, page_entries
        )

    def search(probes: DataFrame) -> DataFrame:
        groups = _cogroup_by_tree(tree_vectors, probes, query_rows)
        return groups.applyInArrow(
            search_group, "query_id long, vec_id long, score double"
        )

    initial_probes = materialize(regions.first_visits(queries))
    initial_matches = materialize(_rank_top_k(search(initial_probes), k))
    thresholds = initial_matches.where(F.col("rank") == k).selectExpr(
        "query_id AS id", "score AS needed"
    )
    extra_matches = search(
        regions.further_visits(initial_probes.join(thresholds, "id", "left"))
    )
    return _rank_top_k(initial_matches.drop("rank").union(extra_matches), k)


def _cogroup_by_tree(
    tree_vectors: DataFrame, probes: DataFrame, query_rows: int
) -> GroupedData:
    """Cogroup each probed tree's vectors with its queries, in batches of about ``query_rows``."""
    tree_queries = probes.select("id", "vector", F.explode("trees").alias("tree"))
    batch_counts = tree_queries.groupBy("tree").agg(
        F.ceil(F.count("*") / query_rows).alias("turns")
    )
    batch_counts = materialize(batch_counts)
    all_batch_ids = F.explode(F.sequence(F.lit(1), "turns")).alias("turn")
    batch_id = F.pmod(F.hash("id"), F.col("turns")) + 1
    points = tree_vectors.join(batch_counts, "tree").select(
        "id", "vector", "tree", all_batch_ids
    )
    queries = tree_queries.join(batch_counts, "tree").select(
        "id", "vector", "tree", batch_id, F.lit(True)
    )
    combined = points.withColumn("is_query", F.lit(False)).union(queries)
    # Set the partition count explicitly, as a group's size in bytes understates its compute cost.
    n_partitions = int(
        tree_vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return combined.repartition(n_partitions, *_COGROUP_KEY).groupBy(*_COGROUP_KEY)


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    deduped = matches.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return deduped.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    is_finite = F.forall("vector", lambda value: F.abs(value) <= _MAX_COMPONENT)
    return df.select(
        df[id_column].cast("long").alias("id"),
        df[vector_column].cast("array<double>").alias("vector"),
    ).where(F.col("id").isNotNull() & is_finite)


def _search_tree(
    vectors: pa.Table,
    query_batch: pa.Table,
    k: int,
    skip_own_id: bool,
    page_entries: int,
) -> pa.Table:
    ids = vectors["id"].to_numpy()
    query_ids = query_batch["id"].to_numpy()
    matrix = as_matrix(
        pa.chunked_array([*vectors["vector"].chunks, *query_batch["vector"].chunks])
    )
    points = matrix[: len(ids)]
    queries = matrix[len(ids) :]
    sq_norms = squared_norms(points)
    points[:, -1] = np.sqrt(sq_norms.max() - sq_norms)
    sq_norm_sums = squared_norms(queries) + sq_norms.max()
    best_ids = np.full((len(queries), k), _NO_ID)
    best_scores = np.full((len(queries), k), -np.inf)

    def update_top_k(query_idx: np.ndarray, point_idx: np.ndarray) -> np.ndarray:
        scores = queries[query_idx] @ points[point_idx].T
        is_candidate = scores >= best_scores[query_idx, -1:]
        if skip_own_id:
            is_candidate &= query_ids[query_idx, None] != ids[point_idx]
        rows, columns = np.nonzero(is_candidate)
        updated_idx = query_idx[np.unique(rows)]
        top_queries, ranks, top_ids, top_scores = _top_k_per_query(
            np.append(query_idx[rows], np.repeat(updated_idx, k)),
            np.append(ids[point_idx[columns]], best_ids[updated_idx]),
            np.append(scores[is_candidate], best_scores[updated_idx]),
            k,
        )
        best_ids[top_queries, ranks], best_scores[top_queries, ranks] = (
            top_ids,
            top_scores,
        )
        return np.sqrt(
            np.maximum(sq_norm_sums[query_idx] - 2 * best_scores[query_idx, -1], 0)
        )

    MetricTree(points, page_entries).search(queries, update_top_k)
    is_match = np.isfinite(best_scores)
    match_query_ids = np.repeat(query_ids, is_match.sum(axis=1))
    top_queries, _, top_ids, top_scores = _top_k_per_query(
        match_query_ids, best_ids[is_match], best_scores[is_match], k
    )
    return pa.table([top_queries, top_ids, top_scores], schema=_MATCH_SCHEMA)


def _top_k_per_query(
    queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> list[np.ndarray]:
    """Return the query, 0-based rank, id and score of each query's top ``k`` distinct ids."""
    order = np.lexsort((-scores, ids, queries))
    is_first = np.ones(len(order), bool)
    is_first[1:] = (np.diff(queries[order]) != 0) | (np.diff(ids[order]) != 0)
    order = order[is_first]
    order = order[np.lexsort((-scores[order], queries[order]))]
    ranks = np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
    order, ranks = order[ranks < k], ranks[ranks < k]
    return [queries[order], ranks, ids[order], scores[order]]

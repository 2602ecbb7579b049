"""Exact Jaccard similarity self-join on word shingles, using R-trees of count vectors.

Documents are partitioned into *pages* of bounded size, each indexed by one R-tree. Candidate pairs
are generated by searching a tree and then verified against the two shingle sets.

Prefix filtering determines which pages a document must search. Its *prefix* holds enough of its
rarest shingles that any two similar documents must share a prefix shingle.

1. Count shingle frequencies over the corpus. Prune documents with too many unique shingles to
   match anything.
2. Deduplicate identical sets. Assign each remaining set a blocking key, ``family``: the smallest
   document ID with which it shares a prefix shingle. Split large families into pages and replicate
   the representative (``hub``), the member with the highest mean shingle frequency, to each page.
3. Search each document's own page.
4. Group pages into coarser partitions, called *books*. Send each document's parity signature (the
   parities of its count vector, a few bits per shingle) to every book that contains one of its
   prefix shingles on another page.
5. Shuffle the full text only to the pages that pass the parity filter. This keeps templated texts,
   whose rarest shingles are still common, from probing every page.

Within a search group, ``is_visitor`` separates the probe side from the indexed build side.

When only connected components are needed, pairs that are already connected are skipped. The
representative connects a near-duplicate cluster across its pages, so the work is linear rather
than quadratic in the cluster size.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from panelcast.llm.arrays import list_array, lengths_to_offsets, concat_ranges
from panelcast.llm.blocks import BLOCK_BYTES, Blocks
from panelcast.llm.components import connected_components
from panelcast.llm.count_tree import CountTree, count_vectors
from panelcast.llm.parity import parity_signature, iter_candidate_pairs
from panelcast.llm.scratch import materialize, summary
from panelcast.llm.text import SHINGLE_WORDS, shingle_sets

_PROFILE = (
    "doc_id long, n_shingles long, n_shared long, typicality double, digest binary, "
    "parities binary, prefix array<long>, text string"
)
# "turn" is a salt: 0 is the within-page self-join, and higher values are bounded probe batches.
_PAGE_COLUMNS = ("page", "turn", "doc_id", "label", "n_shared", "typicality", "text")
_BOOK_COLUMNS = ("book", "turn", "doc_id", "n_shingles", "page", "rank", "parities")
_PAGE_TRIP = ["doc_id", "n_shingles", "page"]
_PAGES_PER_BOOK = 32
_SHINGLES_PER_ROW = 64
_VERIFIED_AT_ONCE = 64


class JaccardJoin:
    """Matches documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    ASCII letters are lowercased, and a text with fewer than ``width`` words yields one shingle.
    Shingles are compared by 64-bit hash. The threshold is evaluated as an exact fraction, so pairs
    exactly at the threshold match. A text that is null or has no words never matches. Rows with a
    null ID are dropped, and rows with the same ID belong to the same component. Other columns are
    ignored, and empty input produces empty results.

    ``block_bytes`` and ``page_shingles`` limit the data held per task and do not affect results.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.75,
        width: int = SHINGLE_WORDS,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
        block_bytes: int = BLOCK_BYTES,
        page_shingles: int = 1 << 17,
    ):
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError("threshold must lie in (0, 1], and width must be positive")
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._width = width
        self._page_shingles = page_shingles
        texts = docs.select(
            docs[id_column].cast("long").alias("doc_id"),
            docs[text_column].alias("text"),
        ).where(F.col("doc_id").isNotNull())
        self._profiles = materialize(
            _profiles(texts, self._threshold, width, block_bytes)
        )
        self._sets = materialize(_deduplicate_sets(self._profiles))
        self._members = materialize(_with_pages(self._sets, page_shingles))

    def copies(self) -> DataFrame:
        """Map each duplicate ``doc_id`` to ``first_id``, the smallest ID with the same shingles."""
        canonical_ids = self._sets.select("digest", F.col("doc_id").alias("first_id"))
        return (
            self._profiles.join(canonical_ids, "digest")
            .where(F.col("doc_id") != F.col("first_id"))
            .select("doc_id", "first_id")
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct sets (``left_id < right_id``) with ``jaccard``.

        Each set is identified by its smallest document ID; ``copies`` lists its duplicates.
        """
        threshold, width = self._threshold, self._width

        def find_page_pairs(rows):
            return _Page(rows, threshold, width).links()

        members = self._members.withColumn("label", F.col("doc_id"))
        return (
            _searches(
                _residents(members).union(
                    _build_join_groups(members, threshold, self._page_shingles)
                )
            )
            .applyInArrow(
                find_page_pairs, "left_id long, right_id long, jaccard double"
            )
            .where(F.col("left_id") < F.col("right_id"))
            .distinct()
        )

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

        ``component_id`` is the smallest document ID in the row's connected component.
        """
        threshold, width = self._threshold, self._width

        def compute_label_updates(rows: DataFrame) -> DataFrame:
            updates = _searches(rows).applyInArrow(
                lambda page: _Page(page, threshold, width).labels(),
                "doc_id long, label long",
            )
            return materialize(updates)

        singletons = self._members.withColumn("label", F.col("doc_id"))
        within_page_labels = compute_label_updates(_residents(singletons))
        labelled = self._members.join(within_page_labels, "doc_id", "left").withColumn(
            "label", F.coalesce("label", "doc_id")
        )
        cross_page_labels = compute_label_updates(
            _build_join_groups(labelled, threshold, self._page_shingles)
        )
        roots = connected_components(
            within_page_labels.union(cross_page_labels).union(self.copies())
        )
        return self._profiles.join(
            roots, F.col("doc_id") == F.col("node"), "left"
        ).select(
            "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
        )


def _profiles(
    texts: DataFrame, threshold: Fraction, width: int, block_bytes: int
) -> DataFrame:
    """Compute shingle statistics per document, plus the search columns for those that may match."""
    blocks = Blocks.for_texts(texts, block_bytes)

    def profile_block(block, block_counts):
        shingles, offsets = shingle_sets(block["text"], width)
        doc_freqs = blocks.totals_of(shingles, block_counts)
        sizes = np.diff(offsets)
        num_shared = np.diff(lengths_to_offsets(doc_freqs > 1)[offsets])
        min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
        is_candidate = (num_shared >= min_overlap) & (sizes > 0)
        digests = [None] * len(sizes)
        signatures = [None] * len(sizes)
        prefixes = [shingles[:0]]
        for row in np.flatnonzero(is_candidate).tolist():
            doc_slice = slice(offsets[row], offsets[row + 1])
            rarest_first = shingles[doc_slice][
                np.argsort(doc_freqs[doc_slice], kind="stable")
            ]
            prefixes.append(
                rarest_first[
                    sizes[row] - num_shared[row] : sizes[row] - min_overlap[row] + 1
                ]
            )
            digests[row] = blake2b(shingles[doc_slice], digest_size=16).digest()
            signatures[row] = parity_signature(shingles[doc_slice])
        prefix_offsets = lengths_to_offsets(
            np.where(is_candidate, num_shared - min_overlap + 1, 0)
        )
        columns = {
            "doc_id": block["doc_id"].combine_chunks(),
            "n_shingles": sizes,
            "n_shared": num_shared,
            "typicality": np.diff(lengths_to_offsets(doc_freqs)[offsets])
            / np.maximum(sizes, 1),
            "digest": pa.array(digests, pa.binary()),
            "parities": pa.array(signatures, pa.binary()),
            "prefix": list_array(
                np.concatenate(prefixes).view(np.int64), prefix_offsets
            ),
            "text": block["text"].take(
                pa.array(np.arange(len(sizes)), mask=~is_candidate)
            ),
        }
        return pa.table(columns)

    grouped_texts = blocks.deal(texts)
    counts = blocks.count_hashes(
        grouped_texts, lambda block: (shingle_sets(block["text"], width)[0], None)
    )
    return grouped_texts.cogroup(counts).applyInArrow(profile_block, _PROFILE)


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    value_columns = (
        "n_shingles",
        "n_shared",
        "typicality",
        "parities",
        "prefix",
        "text",
    )
    return (
        profiles.where(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            *(F.first(name).alias(name) for name in value_columns),
        )
    )


def _with_pages(sets: DataFrame, page_shingles: int) -> DataFrame:
    """Assign a page and a representative to each set, dropping sets that share no prefix shingle."""
    postings = sets.select("doc_id", F.explode("prefix").alias("shingle"))
    shared_shingles = summary(
        postings,
        ["shingle"],
        F.min("doc_id").alias("leader"),
        F.count("*").alias("holders"),
    ).where(F.col("holders") > 1)
    blocking_keys = (
        postings.join(shared_shingles, "shingle")
        .groupBy("doc_id")
        .agg(F.min("leader").alias("family"))
    )
    members = sets.drop("digest").join(materialize(blocking_keys), "doc_id")
    family_stats = summary(
        members,
        ["family"],
        F.least(_required_page_count(page_shingles), F.ceil(F.count("*") / 2)).alias(
            "pages"
        ),
        F.count("*").alias("family_size"),
        F.min_by("doc_id", F.struct(-F.col("typicality"), "doc_id")).alias("hub"),
    )
    page_idx = F.pmod(F.xxhash64("doc_id"), F.col("pages")).alias("part")
    return members.join(family_stats, "family").withColumn(
        "page", F.struct("family", page_idx)
    )


def _required_page_count(page_shingles: int) -> Column:
    return F.ceil(F.sum(F.col("n_shingles") + _SHINGLES_PER_ROW) / page_shingles)


def _residents(members: DataFrame) -> DataFrame:
    """Build the within-page join input, replicating each representative to its family's pages."""
    all_page_indices = F.sequence(F.lit(0), F.col("pages") - 1)
    page_indices = F.when(F.col("doc_id") == F.col("hub"), all_page_indices).otherwise(
        F.array("page.part")
    )
    return (
        members.withColumn("part", F.explode(page_indices))
        .withColumns({"page": F.struct("family", "part"), "turn": F.lit(0)})
        .select(*_PAGE_COLUMNS, F.lit(False).alias("is_visitor"))
    )


def _build_join_groups(
    members: DataFrame, threshold: Fraction, page_shingles: int
) -> DataFrame:
    """Build the cross-page join groups, each with one page's rows and a page-sized probe batch.

    For two documents with different labels, the lower-ranked one is the probe. A representative's
    label is ranked by family size, so most of a large cluster is never sent to other pages.
    """
    book_shingles = page_shingles * _PAGES_PER_BOOK
    num_books = members.agg(_required_page_count(book_shingles)).first()[0] or 1
    page_range_hash = F.xxhash64(
        "family", F.floor(F.col("page.part") / _PAGES_PER_BOOK)
    )
    weight = F.when(F.col("label") == F.col("hub"), F.col("family_size")).otherwise(0)
    members = members.withColumns(
        {
            "book": F.pmod(page_range_hash, F.lit(num_books)),
            "rank": F.struct(weight.alias("weight"), "label"),
        }
    )
    book_groups = _split_skewed_groups(
        members,
        _find_candidate_partitions(members, threshold),
        _BOOK_COLUMNS,
        book_shingles,
    )
    candidate_pages = _searches(book_groups).applyInArrow(
        lambda book: _find_candidate_pages(book, threshold),
        members.select(*_PAGE_TRIP).schema,
    )
    return _split_skewed_groups(
        members, materialize(candidate_pages), _PAGE_COLUMNS, page_shingles
    )


def _split_skewed_groups(
    members: DataFrame, probes: DataFrame, columns: Sequence[str], batch_shingles: int
) -> DataFrame:
    """Salt the probe side and replicate the build side per salt. ``columns[0]`` is the join key."""
    join_key = columns[0]
    salt_counts = summary(
        probes, [join_key], _required_page_count(batch_shingles).alias("turns")
    )
    all_salts = F.explode(F.sequence(F.lit(1), "turns"))
    probe_salt = F.pmod(F.hash("doc_id"), F.col("turns")) + 1
    build_side = members.join(salt_counts, join_key).withColumn("turn", all_salts)
    salted_probes = probes.join(salt_counts, join_key).select(
        "doc_id", join_key, probe_salt.alias("turn")
    )
    probe_side = members.drop(join_key).join(salted_probes, "doc_id")
    return build_side.select(*columns, F.lit(False).alias("is_visitor")).union(
        probe_side.select(*columns, F.lit(True))
    )


def _find_candidate_partitions(members: DataFrame, threshold: Fraction) -> DataFrame:
    """For each document, find the books where a higher-ranked document shares a prefix shingle."""
    # Positional filter: two sets overlap by at most the shingles either has remaining from their
    # first common shingle onward. This bounds the size of any match first seen at this shingle.
    remaining = F.col("n_shared") - F.col("position")
    max_combined_size = (
        remaining * (threshold.numerator + threshold.denominator) / threshold.numerator
    )
    max_match_size = (F.floor(max_combined_size) - F.col("n_shingles")).alias("reach")
    postings = members.select(
        "*", F.posexplode("prefix").alias("position", "shingle")
    ).select("doc_id", "page", "book", "n_shingles", "shingle", "rank", max_match_size)
    page_hash = F.xxhash64("page")
    spans_pages = (F.min(page_hash) != F.max(page_hash)).alias("is_scattered")
    cross_page_shingles = summary(postings, ["shingle"], spans_pages).where(
        "is_scattered"
    )
    postings = materialize(
        postings.join(cross_page_shingles, "shingle", "left_semi").drop("page")
    )
    book_stats = postings.groupBy("shingle", F.col("book").alias("host")).agg(
        F.max("rank").alias("host_rank"),
        F.min("n_shingles").alias("host_size"),
        F.max("reach").alias("host_reach"),
    )
    max_ranks = summary(postings, ["shingle"], F.max("rank").alias("highest"))
    probes = materialize(postings.join(max_ranks, "shingle").where("rank < highest"))
    return materialize(
        probes.join(book_stats, "shingle")
        .where("rank < host_rank AND host_size <= reach AND n_shingles <= host_reach")
        .select("doc_id", "n_shingles", F.col("host").alias("book"))
        .distinct()
    )


def _find_candidate_pages(book: pa.Table, threshold: Fraction) -> pa.Table:
    """For each probe row in a book, find the other pages that may contain a higher-ranked match."""
    sort_keys = ("rank.weight", "rank.label", "is_visitor")
    rows = book.flatten().append_column("page", book["page"])
    rows = rows.sort_by([(name, "ascending") for name in sort_keys])
    page_keys = np.stack(
        [rows["page.family"].to_numpy(), rows["page.part"].to_numpy()], axis=1
    )
    _, first_rows, page_ids = np.unique(
        page_keys, axis=0, return_index=True, return_inverse=True
    )
    sizes = rows["n_shingles"].to_numpy()
    is_probe = rows["is_visitor"].to_numpy()
    encoded_pairs = [page_ids[:0]]
    for probes, targets in iter_candidate_pairs(
        rows["parities"], sizes, is_probe, threshold
    ):
        is_cross_page = page_ids[probes] != page_ids[targets]
        encoded_pairs.append(
            np.unique((probes * len(first_rows) + page_ids[targets])[is_cross_page])
        )
    probes, targets = np.divmod(
        np.unique(np.concatenate(encoded_pairs)), len(first_rows)
    )
    columns = [
        rows["doc_id"].take(probes),
        sizes[probes],
        rows["page"].take(first_rows[targets]),
    ]
    return pa.table(columns, names=_PAGE_TRIP)


def _searches(rows: DataFrame) -> GroupedData:
    """Group by the first two columns: the join key and the salt.

    The partition count is explicit because data size underestimates the compute cost.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = rows.columns[:2]
    return rows.repartition(num_partitions, *keys).groupBy(*keys)


class _Page:
    """The R-tree index of one page, searched by its probe rows or self-joined if there are none."""

    def __init__(self, rows: pa.Table, threshold: Fraction, width: int):
        ids = rows["doc_id"].to_numpy()
        is_probe = rows["is_visitor"].to_numpy()
        rows = rows.take(np.lexsort((ids, -rows["typicality"].to_numpy(), is_probe)))
        self._ids = rows["doc_id"].to_numpy()
        self._labels = rows["label"].to_numpy()
        self._overlaps = rows["n_shared"].to_numpy()
        self._threshold = threshold
        self._residents = len(ids) - int(is_probe.sum())

        shingles, self._offsets = shingle_sets(rows["text"], width)
        self._sizes = np.diff(self._offsets)
        self._points = count_vectors(shingles, self._offsets)
        self._tree = CountTree(
            self._points[: self._residents], self._overlaps[: self._residents]
        )
        distinct_shingles, self._codes = np.unique(shingles, return_inverse=True)
        self._holder = np.full(len(distinct_shingles), -1, np.int32)

    def links(self) -> pa.Table:
        """Return all verified pairs with their Jaccard similarity."""
        pairs = []
        for row, candidates in self._survivors():
            matches, jaccard = self._verify(row, candidates)
            doc_id = self._ids[row]
            match_ids = self._ids[matches]
            pairs.append(
                (np.minimum(doc_id, match_ids), np.maximum(doc_id, match_ids), jaccard)
            )
        columns = [np.concatenate(column) for column in zip(*pairs)]
        return pa.table(columns, names=["left_id", "right_id", "jaccard"])

    def labels(self) -> pa.Table:
        """Merge matching documents into components and return the labels that changed.

        Each merged component takes the label of its build-side row with the highest ``typicality``.
        """
        _, first_rows, inverse = np.unique(
            self._labels, return_index=True, return_inverse=True
        )
        roots = first_rows[inverse]
        for row, candidates in self._survivors():
            while len(candidates := candidates[roots[candidates] != roots[row]]):
                batch, candidates = np.split(candidates, [_VERIFIED_AT_ONCE])
                roots_to_merge = roots[np.append(self._verify(row, batch)[0], row)]
                if len(roots_to_merge) > 1:
                    roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
            if not roots.any():
                break
        changed = self._labels[roots] != self._labels
        return pa.table(
            {"doc_id": self._ids[changed], "label": self._labels[roots][changed]}
        )

    def _survivors(self) -> Iterator[tuple[int, np.ndarray]]:
        probe_rows = range(self._residents, len(self._ids))
        for row in probe_rows or range(self._residents):
            candidates = self._tree.search(
                self._points[row], self._overlaps[row], self._threshold
            )
            yield row, candidates if probe_rows else candidates[candidates > row]

    def _verify(self, row: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        self._holder[self._codes[self._offsets[row] : self._offsets[row + 1]]] = row
        sizes = self._sizes[others]
        hits = (
            self._holder[self._codes[concat_ranges(self._offsets[others], sizes)]]
            == row
        )
        overlap = np.diff(lengths_to_offsets(hits)[lengths_to_offsets(sizes)])
        union = self._sizes[row] + sizes - overlap
        is_match = (
            overlap * self._threshold.denominator >= union * self._threshold.numerator
        )
        return others[is_match], overlap[is_match] / union[is_match]

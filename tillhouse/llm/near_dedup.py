"""Cluster near-duplicates with b-bit MinHash LSH, verifying every edge on the full shingle sets.

1. Compute band keys and a packed signature per document. Documents with identical shingle sets are
   deduplicated to one representative.
2. Bucket the representatives by band key. Those with no similar signature in their bucket are
   pruned before any shingle set is loaded.
3. Merge buckets with the same minimum id into a candidate *group*. Its shingle sets go to one task,
   which estimates and verifies similarities and returns a spanning forest. Candidate pairs are
   never materialized.
4. Split groups too large for one task into blocks, replicating the minimum id to each. If the group
   is still disconnected, compare the members outside its largest component with all others, two
   blocks at a time. Only this last step is superlinear in the corpus size, and it misses no edge.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import (
    from_binary,
    from_lists,
    lengths_to_offsets,
    to_binary,
    to_lists,
)
from tillhouse.llm.corpus import select_texts
from tillhouse.llm.minhash import MinHash
from tillhouse.llm.tasks import Batches, broadcast_if_small, map_batches, map_partitions
from tillhouse.operators.components import connected_components
from tillhouse.operators.skew import detach_key
from tillhouse.session import materialize

SMALL_BUCKET_SIZE = 64
BLOCK_WEIGHT = 500_000
WEIGHT_PER_DOCUMENT = 500
LINKS_PER_TASK = 500_000

_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, signature array<long>, bands array<long>"
_SHINGLE_SET_SCHEMA = "doc_id long, shingles binary"
_EDGE_SCHEMA = "node long, other long"


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    minhash: MinHash = MinHash(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` and ``kept`` flag.

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least
    ``threshold``. Each connected component is labeled with its minimum ``doc_id``, and that
    document is kept. ``block_weight`` is the approximate number of shingles per block and does not
    affect the result.

    Text that is null or has no words has no shingles or edges. Long texts are not truncated, and
    the threshold is inclusive. Rows with a null ``doc_id`` are dropped, the rest are deduplicated
    on it, and other columns are ignored. Empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    texts = select_texts(docs)
    sketches = materialize(
        map_batches(texts, partial(_compute_sketches, minhash), _SKETCH_SCHEMA),
        "sketches",
    )
    representatives = (
        sketches.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"))
    )
    distinct_sketches = sketches.join(
        representatives, col("doc_id") == col("node"), "left_semi"
    )
    members = materialize(
        _find_candidate_groups(distinct_sketches, minhash, threshold), "members"
    )

    candidate_ids = broadcast_if_small(
        materialize(members.select("doc_id").distinct(), "wanted")
    )
    shingle_sets = map_batches(
        texts.join(candidate_ids, "doc_id", "left_semi"),
        partial(_compute_shingle_sets, minhash),
        _SHINGLE_SET_SCHEMA,
    )
    members = members.join(
        sketches.select("doc_id", "n_shingles", "signature"), "doc_id"
    )
    clusterer = _CandidateClusterer(
        materialize(shingle_sets, "sets"), minhash, threshold, block_weight
    )
    components = clusterer.components(materialize(members, "members"))

    return (
        sketches.join(detach_key(representatives, "digest"), "digest", "left")
        .withColumn("node", coalesce("node", "doc_id"))
        .join(components, "node", "left")
        .selectExpr("doc_id", "n_shingles", "coalesce(component, node) AS component_id")
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def _compute_sketches(minhash: MinHash, batch: pa.RecordBatch) -> Sequence:
    shingle_sets = list(minhash.shingle_sets(batch["text"]))
    min_hashes = np.array([minhash.minima_of(shingles) for shingles in shingle_sets])

    def to_list_array(matrix: np.ndarray) -> pa.ListArray:
        return to_lists(
            matrix.view(np.int64).ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
        )

    sizes = list(map(len, shingle_sets))
    digests = [xxhash.xxh3_128_digest(s.tobytes()) for s in shingle_sets]
    signatures = to_list_array(minhash.pack(min_hashes))
    bands = to_list_array(minhash.band_keys(min_hashes))
    return batch["doc_id"], sizes, digests, signatures, bands


def _compute_shingle_sets(minhash: MinHash, batch: pa.RecordBatch) -> Sequence:
    shingle_sets = list(minhash.shingle_sets(batch["text"]))
    return batch["doc_id"], to_binary(
        np.concatenate(shingle_sets), lengths_to_offsets(list(map(len, shingle_sets)))
    )


def _find_candidate_groups(
    sketches: DataFrame, minhash: MinHash, threshold: float
) -> DataFrame:
    """Return candidate ``(group, doc_id)`` rows. Large buckets are compared later, in blocks."""
    banded = sketches.select(explode("bands").alias("bucket"), "doc_id")
    buckets = (
        banded.groupBy("bucket")
        .agg(count("*").alias("size"), F.min("doc_id").alias("group"))
        .where("size > 1")
    )
    bucket_members = materialize(
        banded.join(detach_key(buckets, "bucket"), "bucket"), "buckets"
    )
    small_buckets = bucket_members.where(col("size") <= SMALL_BUCKET_SIZE).join(
        sketches, "doc_id"
    )
    small_buckets = small_buckets.select("bucket", "doc_id", "signature")
    partners = small_buckets.toDF("partner_bucket", "partner_id", "partner_signature")
    estimate = minhash.estimate_column(col("signature"), col("partner_signature"))
    is_bucket_pair = expr("bucket = partner_bucket AND doc_id != partner_id")
    return (
        small_buckets.join(
            partners,
            is_bucket_pair & (estimate > minhash.lowest_estimate(threshold)),
            "left_semi",
        )
        .select(
            F.min("doc_id").over(Window.partitionBy("bucket")).alias("group"), "doc_id"
        )
        .union(
            bucket_members.where(col("size") > SMALL_BUCKET_SIZE).select(
                "group", "doc_id"
            )
        )
        .distinct()
    )


class _CandidateClusterer:
    """Finds the connected components of verified edges within candidate groups."""

    def __init__(
        self,
        shingle_sets: DataFrame,
        minhash: MinHash,
        threshold: float,
        block_weight: int,
    ):
        self.sets = shingle_sets
        self.minhash = minhash
        self.block_weight = block_weight
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)

    def components(self, members: DataFrame) -> DataFrame:
        """Return ``node`` and ``component`` for every document with at least one edge."""
        groups = members.groupBy("group").agg(self._blocks(lit(True)).alias("blocks"))
        members = materialize(
            members.join(detach_key(groups, "group"), "group"), "members"
        )
        hashed_block = array(pmod(xxhash64("group", "doc_id"), "blocks"))
        block_ids = when(expr("doc_id = group"), expr("sequence(0, blocks - 1)"))
        assignments = members.withColumn(
            "block", explode(block_ids.otherwise(hashed_block))
        )
        edges = self._links(assignments.withColumn("partner", col("block")))
        components = _find_components(edges)

        unresolved = self._unsettled(
            members.where("blocks > 1").drop("blocks"), components
        )
        if unresolved.isEmpty():
            return components
        cross_block_edges = self._links(
            self._block_pairs(self._without_loners(unresolved))
        )
        return _find_components(components.union(cross_block_edges))

    def _blocks(self, condition: Column) -> Column:
        weight = when(condition, col("n_shingles") + WEIGHT_PER_DOCUMENT).otherwise(0)
        return least(ceil(F.sum(weight) / self.block_weight), count_if(condition))

    def _unsettled(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Return members of disconnected groups, flagging those ``outside`` the largest component."""
        labeled = members.join(components.toDF("doc_id", "component"), "doc_id", "left")
        labeled = labeled.withColumn("component", coalesce("component", "doc_id"))
        largest_components = (
            labeled.groupBy("group", "component")
            .count()
            .groupBy("group")
            .agg(
                F.max(struct("count", "component")).alias("core"),
                count("*").alias("parts"),
            )
            .where("parts > 1")
        )
        unresolved = labeled.join(detach_key(largest_components, "group"), "group")
        outside_expr = "component != core.component AS outside"
        return materialize(
            unresolved.selectExpr(*members.columns, outside_expr), "unsettled"
        )

    def _without_loners(self, members: DataFrame) -> DataFrame:
        """Prune members with too many unshared shingles to match any other, e.g. filled-in forms."""
        shingle_sets = self.sets.join(
            members.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        decoded = map_batches(
            shingle_sets, _decode_shingles, "doc_id long, shingles array<long>"
        )
        unshared_counts = (
            decoded.select("doc_id", explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
            .where("holders = 1")
            .groupBy("doc_id")
            .agg(count("*").alias("own"))
        )
        n_shingles, (numerator, denominator) = (
            col("n_shingles"),
            self.threshold.as_integer_ratio(),
        )
        can_match = (
            denominator * (n_shingles - coalesce("own", lit(0)))
            >= numerator * n_shingles
        )
        return materialize(
            members.join(unshared_counts, "doc_id", "left").where(can_match),
            "unsettled",
        )

    def _block_pairs(self, members: DataFrame) -> DataFrame:
        """Hash members into blocks, and pair each ``outside`` block with every block in its group."""
        is_outside = col("outside")
        doc_hash = xxhash64("doc_id")
        block_counts = self._blocks(is_outside).alias("outer"), self._blocks(
            ~is_outside
        ).alias("inner")
        n_outer, n_inner = col("outer"), col("inner")
        groups = members.groupBy("group").agg(*block_counts).where(n_outer > 0)
        block_id = when(is_outside, pmod(doc_hash, n_outer)).otherwise(
            n_outer + pmod(doc_hash, n_inner)
        )
        partner_blocks = sequence(
            lit(0), when(is_outside, n_outer + n_inner).otherwise(n_outer) - 1
        )
        return (
            members.join(detach_key(groups, "group"), "group")
            .withColumn("block", block_id)
            .withColumn("partner", explode(partner_blocks))
        )

    def _links(self, assignments: DataFrame) -> DataFrame:
        """Return the spanning forest edges of each tile, i.e. each ``(block, partner)`` pair."""
        minhash, threshold = self.minhash, self.threshold
        tile_key = struct(
            "group", least("block", "partner"), greatest("block", "partner")
        )
        edges = (
            assignments.select(xxhash64(tile_key).alias("tile"), "doc_id", "signature")
            .join(self.sets, "doc_id")
            .groupBy("tile")
            .applyInArrow(
                lambda tile: _build_spanning_forest(tile, minhash, threshold),
                _EDGE_SCHEMA,
            )
        )
        return materialize(edges, "links")


def _find_components(edges: DataFrame) -> DataFrame:
    """Find connected components, contracting bounded partitions first to avoid most shuffles."""
    partitioned_edges = edges.repartition(edges.count() // LINKS_PER_TASK + 1)
    return connected_components(
        map_partitions(partitioned_edges, _contract_to_stars, _EDGE_SCHEMA)
    )


def _contract_to_stars(batches: Batches) -> Iterator[Sequence]:
    """Connect each node to the minimum node of its component within this partition."""
    edges = np.concatenate(
        [np.zeros((0, 2), np.int64), *(batch.to_tensor() for batch in batches)]
    )
    nodes, node_indices = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while np.ptp(edge_roots := roots[node_indices], axis=1).any():
        np.minimum.at(roots, edge_roots.max(axis=1), edge_roots.min(axis=1))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    yield nodes, nodes[roots]


def _decode_shingles(batch: pa.RecordBatch) -> Sequence:
    return batch["doc_id"], to_lists(*from_binary(batch["shingles"], "<i8"))


def _build_spanning_forest(
    tile: pa.Table, minhash: MinHash, threshold: Fraction
) -> pa.Table:
    """Return a forest with the same connected components as the tile's full similarity graph."""
    doc_ids = tile["doc_id"].to_numpy()
    n_docs = tile.num_rows
    packed, _ = from_lists(tile["signature"].combine_chunks())
    signatures = packed.view(np.uint64).reshape(n_docs, -1)
    shingles, offsets = from_binary(tile["shingles"].combine_chunks(), "<u8")
    encoded = pa.array(shingles).dictionary_encode()
    codes = encoded.indices.to_numpy()
    sizes = np.diff(offsets)
    shingle_sets = to_lists(codes, offsets)
    shingle_mask = np.zeros(len(encoded.dictionary), np.int32)
    min_estimate = minhash.lowest_estimate(float(threshold))

    roots = np.arange(n_docs)
    for i in range(1, n_docs):
        candidates = np.flatnonzero(
            minhash.estimate(signatures[i], signatures[:i]) > min_estimate
        )
        if not len(candidates):
            continue
        doc_codes = codes[offsets[i] : offsets[i + 1]]
        candidate_codes, candidate_offsets = from_lists(shingle_sets.take(candidates))
        shingle_mask[doc_codes] = 1
        intersection = np.add.reduceat(
            shingle_mask[candidate_codes], candidate_offsets[:-1], dtype=np.int64
        )
        shingle_mask[doc_codes] = 0
        union = sizes[i] + sizes[candidates] - intersection
        matches = candidates[
            threshold.denominator * intersection >= threshold.numerator * union
        ]
        roots[np.bincount(roots[matches], minlength=n_docs)[roots] > 0] = i
    is_child = roots != np.arange(n_docs)
    return pa.table({"node": doc_ids[is_child], "other": doc_ids[roots[is_child]]})

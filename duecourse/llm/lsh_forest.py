"""A Jaccard self-join on word shingles, using a MinHash LSH forest with exact verification.

Based on Bawa, Condie and Ganesan, "LSH Forest: Self-Tuning Indexes for Similarity Search" (2005).
In each tree a document's label is a string of MinHash digits, and the sorted labels form a prefix
trie. Documents that share a prefix are candidates. The search starts with full labels, estimates
recall from the links verified so far, and shortens the prefix until recall meets the target.

Large groups are cheap to process. Documents with identical shingle sets are indexed once, as a
single leaf. Near-duplicates close to the same centroid form a clique, whose links are counted
without pairwise comparison. The rest of a large subtree is split into tiles that are searched in
separate tasks (:mod:`forest_tiles`), which emit link counts rather than an edge list.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from duecourse.functions.amounts import null_to_zero
from duecourse.llm.corpus import select_id_and_text, deduplicate_by_id, stored_step
from duecourse.llm.forest_tiles import (
    SUBTREE_KEYS,
    TILE_MEMBER_COLUMNS,
    TILE_KEYS,
    find_sets_near_centroid,
    candidate_depths,
    verify_candidates,
)
from duecourse.llm.minhash import LABEL_DIGITS, shingle_sets, tree_labels
from duecourse.llm.sparse_join import join_sparse
from duecourse.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    split_batches_by_bytes,
    rebatch_by_group,
)
from duecourse.operators.components import connected_components
from duecourse.operators.reshape import empty_frame, union_all
from duecourse.session import get_shuffle_partitions
from duecourse.sources.workspace import materialize, materialize_step

_SLICE_BYTES = 1 << 20
_TILE_MEMBER_SCHEMA = (
    "tree int, prefix long, low long, high long, block long, doc_id long, clique long"
)


@dataclass(frozen=True)
class ForestConfig:
    """Similarity settings, recall target and block size limits for the LSH forest."""

    threshold: float = 0.8
    shingle_words: int = 5
    trees: int = 32
    target_recall: float = 0.99999
    block_documents: int = 1000
    block_shingles: int = 1_000_000

    def __post_init__(self):
        if self.chance(self.threshold, 1) < self.target_recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.target_recall}"
            )

    def chance(self, similarity: float, depth: int) -> float:
        """Return the probability that a pair shares a prefix of this depth in at least one tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    @property
    def floor(self) -> int:
        """The greatest depth at which even pairs exactly at the threshold meet the target recall."""
        depths = range(1, LABEL_DIGITS + 1)
        return max(
            d for d in depths if self.chance(self.threshold, d) >= self.target_recall
        )

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as a fraction, so that a similarity of exactly 4/5 meets 0.8."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def prefix(self, label: Column) -> Column:
        """Return the first ``floor`` digits of a label."""
        return shiftrightunsigned(label, 8 * (LABEL_DIGITS - self.floor))

    def blocks(self, num_documents: Column, num_shingles: Column) -> Column:
        """Return the number of blocks needed for the given document and shingle counts."""
        return ceil(
            greatest(
                num_documents / self.block_documents, num_shingles / self.block_shingles
            )
        )

    def depth_needed(
        self, similarity_histogram: Mapping[float, int], searched: int
    ) -> int:
        """Return the greatest depth expected to meet the target recall, given the depth ``searched``.

        ``similarity_histogram`` counts documents by their minimum link similarity, so that a large
        group does not outweigh isolated pairs. Each count is divided by its detection probability,
        and one undetected link at the threshold is always assumed.
        """
        expected_counts = [
            (s, n / self.chance(s, searched)) for s, n in similarity_histogram.items()
        ]
        expected_counts.append((self.threshold, 1))
        target_count = self.target_recall * sum(n for _, n in expected_counts)
        for depth in range(searched, self.floor, -1):
            if (
                sum(n * self.chance(s, depth) for s, n in expected_counts)
                >= target_count
            ):
                return depth
        return self.floor


def cluster_similar_documents(
    documents: DataFrame, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links`` and ``kept`` for each document.

    Two documents are linked if the Jaccard similarity of their 64-bit shingle hashes reaches the
    threshold. ``n_links`` counts a document's links, including those to duplicates. ``class_id`` is
    the smallest id in its connected component, and that document is the one ``kept``. A text
    shorter than one shingle links only to texts with the same words, and a null or blank text has
    no links. Rows without an id are dropped, and the rest are deduplicated by id.
    """
    spark = documents.sparkSession

    def assign_clusters() -> DataFrame:
        texts = deduplicate_by_id(select_id_and_text(documents))
        signatures = materialize(_sign(texts, forest))
        leaves = materialize(
            signatures.groupBy("set_id", "size", "labels").agg(
                F.min("doc_id").alias("doc_id"), count("*").alias("copies")
            )
        )
        members = materialize_step(spark, _subtree_members, leaves, forest)
        cliques = materialize_step(spark, _find_cliques, members, texts, forest)
        tile_members = materialize_step(
            spark, _assign_candidates_to_tiles, leaves, members, cliques, forest
        )
        candidate_leaves = materialize_step(
            spark, _join_candidate_texts, leaves, tile_members, texts
        )
        clique_links = cliques.withColumnRenamed("clique", "partner")
        links = union_all(
            [clique_links, _descend(tile_members, candidate_leaves, forest)]
        )
        degrees = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
        roots = connected_components(links.select("doc_id", "partner")).toDF(
            "doc_id", "root"
        )
        clusters = (
            leaves.join(degrees, "doc_id", "left")
            .join(roots, "doc_id", "left")
            .select(
                "set_id",
                coalesce("root", "doc_id").alias("class_id"),
                (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
            )
        )
        linked_docs = signatures.join(
            materialize(clusters.where(col("n_links") > 0)), "set_id"
        )
        class_id = coalesce("class_id", "doc_id")
        return texts.join(linked_docs, "doc_id", "left").select(
            "doc_id",
            class_id.alias("class_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
            (class_id == col("doc_id")).alias("kept"),
        )

    return stored_step(spark, assign_clusters)


def _sign(texts: DataFrame, forest: ForestConfig) -> DataFrame:
    """Compute the shingle set digest, set size and MinHash labels of each text that has words."""

    def compute_signatures(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
            sets = shingle_sets(batch["text"], forest.shingle_words)
            sizes = np.array([len(shingles) for shingles in sets])
            if sets := [shingles for shingles in sets if len(shingles)]:
                digests = map(xxh3_128_digest, sets)
                labels = tree_labels(sets, forest.trees)
                yield batch["doc_id"].filter(sizes > 0), list(digests), sizes[
                    sizes > 0
                ], [*labels]

    return map_batches(
        texts,
        compute_signatures,
        "doc_id long, set_id binary, size long, labels array<long>",
    )


def _subtree_members(leaves: DataFrame, forest: ForestConfig) -> DataFrame:
    """Return one row per leaf and subtree, for subtrees at depth ``floor`` with multiple leaves."""
    leaf_labels = leaves.select(
        "doc_id", "size", "copies", posexplode("labels").alias(*SUBTREE_KEYS)
    )
    nodes = leaf_labels.withColumn("prefix", forest.prefix(col("prefix")))
    subtrees = nodes.groupBy(SUBTREE_KEYS).agg(
        count("*").alias("leaves"), F.sum("size").alias("shingles")
    )
    is_oversized = (forest.blocks(col("leaves"), col("shingles")) > 1).alias("crowded")
    multi_leaf_subtrees = subtrees.where(col("leaves") > 1).select(
        *SUBTREE_KEYS, "leaves", is_oversized
    )
    return join_sparse(nodes, multi_leaf_subtrees, keys=SUBTREE_KEYS)


def _find_cliques(
    members: DataFrame, texts: DataFrame, forest: ForestConfig
) -> DataFrame:
    """Find cliques of provably linked leaves in subtrees that exceed one block.

    Returns ``doc_id``, ``clique`` and ``links``. Each leaf is checked once, in a block of its
    largest subtree. Blocks from the same near-duplicate group produce the same centroid, and
    therefore the same clique, which is identified by its smallest document id.
    """

    def find_clique_members(block: pa.Table) -> Iterator[Columns]:
        sets = shingle_sets(block["text"].combine_chunks(), forest.shingle_words)
        centroid, is_near = find_sets_near_centroid(sets, forest.exact_threshold)
        clique_members = block.select(["doc_id", "copies"]).filter(is_near)
        yield *clique_members.to_pydict().values(), [xxh3_128_digest(centroid)] * len(
            clique_members
        )

    oversized = members.where("crowded")
    if oversized.isEmpty():
        return empty_frame(texts.sparkSession, "doc_id long, clique long, links long")
    largest_subtree = F.max(struct("leaves", *SUBTREE_KEYS)).alias("fork")
    assignments = oversized.groupBy("doc_id", "size", "copies").agg(largest_subtree)
    assignments = materialize(assignments.withColumn("fork", xxhash64("fork")))
    block_counts = assignments.groupBy("fork").agg(
        forest.blocks(count("*"), F.sum("size")).alias("blocks")
    )
    block = xxhash64("fork", pmod(xxhash64("doc_id"), "blocks")).alias("block")
    block_members = assignments.join(materialize(block_counts), "fork").select(
        "doc_id", "copies", block
    )
    schema = "doc_id long, copies long, centre binary"
    clique_members = materialize(
        map_groups(
            join_sparse(texts, block_members), "block", find_clique_members, schema
        )
    )
    totals = clique_members.groupBy("centre").agg(F.min("doc_id"), F.sum("copies"))
    joined = clique_members.join(
        materialize(totals.toDF("centre", "clique", "total")), "centre"
    )
    return joined.select(
        "doc_id", "clique", (col("total") - col("copies")).alias("links")
    )


def _assign_candidates_to_tiles(
    leaves: DataFrame, members: DataFrame, cliques: DataFrame, forest: ForestConfig
) -> DataFrame:
    """Split subtrees into tiles and return the members that have candidates, with match depths.

    A subtree's largest clique (its core) is assigned the last blocks, which are never paired with
    each other.
    """

    def find_candidate_depths(batches: Batches) -> Iterator[Columns]:
        for tiles in rebatch_by_group(batches, TILE_KEYS):
            yield candidate_depths(tiles, forest.floor, forest.exact_threshold)

    members = materialize(members.join(cliques, "doc_id", "left"))
    size_aggs = count("*").alias("n"), F.sum("size").alias("size")
    clique_sizes = members.groupBy(*SUBTREE_KEYS, "clique").agg(*size_aggs)
    core = F.max(when(isnotnull("clique"), struct("n", "size", "clique")))
    core_leaves = null_to_zero(core["n"])
    core_shingles = null_to_zero(core["size"])
    block_counts = clique_sizes.groupBy(SUBTREE_KEYS).agg(
        core["clique"].alias("core"),
        forest.blocks(core_leaves, core_shingles).alias("inner"),
        forest.blocks(F.sum("n") - core_leaves, F.sum("size") - core_shingles).alias(
            "outer"
        ),
    )
    core_blocks = col("inner")
    other_blocks = col("outer")
    doc_hash = xxhash64("doc_id")
    in_core = col("clique") == col("core")
    block = when(in_core, other_blocks + pmod(doc_hash, core_blocks)).otherwise(
        pmod(doc_hash, other_blocks)
    )
    num_paired_blocks = when(in_core, other_blocks).otherwise(
        other_blocks + core_blocks
    )
    assignment = struct("tree", block.alias("block"), num_paired_blocks.alias("reach"))
    assignments = (
        members.join(materialize(block_counts.where(other_blocks > 0)), SUBTREE_KEYS)
        .groupBy("doc_id", coalesce("clique", "doc_id").alias("clique"))
        .agg(collect_list(assignment).alias("places"))
    )
    label = col("labels")[col("tree")]
    tile_members = (
        join_sparse(leaves.select("doc_id", "size", "labels"), assignments)
        .select("doc_id", "clique", "size", "labels", inline("places"))
        .withColumn("other", explode(sequence(lit(0), col("reach") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .withColumn("prefix", forest.prefix(label))
        .select(*TILE_MEMBER_COLUMNS, "size", "labels")
    )
    return map_batches(
        _partition_by_tile(tile_members, label),
        find_candidate_depths,
        f"{_TILE_MEMBER_SCHEMA}, depths int",
    )


def _join_candidate_texts(
    leaves: DataFrame, seats: DataFrame, texts: DataFrame
) -> DataFrame:
    """Join leaves that have candidates to their texts, which take half the bytes of shingles."""
    candidate_leaves = join_sparse(
        leaves.drop("set_id"), seats.select("doc_id").distinct()
    )
    return join_sparse(texts, candidate_leaves)


def _descend(seats: DataFrame, leaves: DataFrame, forest: ForestConfig) -> DataFrame:
    """Verify candidates at decreasing prefix depths until the estimated recall meets the target."""
    verified_links = []
    searched = LABEL_DIGITS + 1
    depth = LABEL_DIGITS
    while depth < searched:
        verified_links.append(
            materialize(_verify_tiles(seats, leaves, forest, range(depth, searched)))
        )
        similarity_bin = greatest(
            F.floor(col("weakest") * 100) / 100, lit(forest.threshold)
        )
        min_similarities = (
            union_all(verified_links)
            .groupBy("doc_id")
            .agg(F.min("weakest").alias("weakest"))
        )
        histogram = dict(min_similarities.groupBy(similarity_bin).count().collect())
        searched = depth
        depth = forest.depth_needed(histogram, depth)
    return union_all(verified_links)


def _verify_tiles(
    seats: DataFrame, leaves: DataFrame, forest: ForestConfig, depths: range
) -> DataFrame:
    def verify_batches(batches: Batches) -> Iterator[Columns]:
        for tiles in rebatch_by_group(
            split_batches_by_bytes(batches, 8 * _SLICE_BYTES), TILE_KEYS
        ):
            sets = []
            for chunk in split_batches_by_bytes(tiles.to_batches(), _SLICE_BYTES):
                sets += shingle_sets(chunk["text"], forest.shingle_words)
            yield verify_candidates(
                tiles, sets, forest.floor, forest.exact_threshold, depths
            )

    active_members = seats.where(
        col("depths").bitwiseAND(sum(1 << depth for depth in depths)) != 0
    )
    schema = "doc_id long, partner long, links long, weakest double"
    return map_batches(
        _partition_by_tile(join_sparse(leaves, active_members)), verify_batches, schema
    )


def _partition_by_tile(seats: DataFrame, *order: Column) -> DataFrame:
    # Tiles are compute-heavy for their size in bytes, so their partitions must not be coalesced.
    partitioned = seats.repartition(
        get_shuffle_partitions(seats.sparkSession), *TILE_KEYS
    )
    return partitioned.sortWithinPartitions(*TILE_KEYS, "block", *order)

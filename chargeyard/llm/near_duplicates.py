"""Near-duplicate detection using an inverted index over MinHash signatures.

1. Documents with identical shingle sets are linked to one representative, and only it continues.
2. Each is indexed by every (position, value) pair of its signature, and the posting lists are
   counted. Documents with too few shared keys to reach the match threshold are pruned; most are.
3. The remaining candidates sort their keys by frequency for prefix filtering. Each is assigned a
   leader, the most typical document in any of its prefix posting lists. Followers are partitioned
   into blocks, with the leader replicated to each. This resolves small clusters, and dense ones of
   any size, in linear time.
4. The remaining comparisons run over pairs of blocks: families (leader clusters) that share a
   prefix key, and followers not connected to their leader. Only this step can be superlinear.

Collisions are counted and edges verified on the full shingle sets within a cell (a block or a pair
of blocks), which has a bounded size and emits at most one edge per document. No posting list is
truncated and no pair is skipped that could merge two components.

Null texts and texts without words have an empty shingle set and never match; neither do rows with a
null id. Rows with the same id count as one document; if their texts differ, only one is compared.
The document with the smallest id in each group is kept.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from chargeyard.llm.batches import map_texts
from chargeyard.llm.documents import (
    broadcast_if_small,
    pack_documents,
    unpack_documents,
)
from chargeyard.llm.minhash import SimilarityConfig, cluster_cell, sketch
from chargeyard.operators.components import connected_components
from chargeyard.operators.groups import join_aggregate
from chargeyard.sources.scratch import materialize

BLOCK_DOCUMENTS = 256
# Texts longer than this count as multiple documents when sizing blocks.
DOCUMENT_BYTES = 16_384
# Up to this many blocks of followers, pairwise comparison is cheaper than another leader pass.
FEW_BLOCKS = 16


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    roots = sketches.groupBy("fingerprint").agg(F.min("doc_id").alias("root"))
    with_roots = join_aggregate(
        sketches.select("doc_id", "fingerprint"), roots, ["fingerprint"]
    )
    return with_roots.filter(col("doc_id") != col("root")).select("doc_id", "root")


def _find_candidates(
    docs: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    block_documents: int,
) -> DataFrame:
    """Return documents with enough shared keys to match, with their text and keys (rarest first)."""
    postings = sketches.select("doc_id", explode("signature").alias("key"))
    key_counts = (
        postings.groupBy("key").agg(count("*").alias("length")).filter("length > 1")
    )
    min_collisions = similarity.min_collisions
    prefix = F.slice("lists", 1, size("lists") - min_collisions + 1)
    # Leader score: a document is more typical of its cluster when even its rarest keys are frequent.
    leader_score = aggregate(
        prefix["length"], lit(0).cast("long"), lambda acc, x: acc + x
    )
    candidate_keys = materialize(
        join_aggregate(postings, key_counts, ["key"])
        .groupBy("doc_id")
        .agg(sort_array(collect_set(struct("length", "key"))).alias("lists"))
        .filter(size("lists") >= min_collisions)
        .select(
            "doc_id",
            col("lists.key").alias("keys"),
            prefix["key"].alias("prefix"),
            leader_score.alias("typical"),
        )
    )
    texts = (
        docs.select("doc_id", "text")
        .join(
            broadcast_if_small(candidate_keys.select("doc_id")), "doc_id", "left_semi"
        )
        .filter(col("text").rlike(r"\S"))
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    size_weight = ceil(octet_length("text") / DOCUMENT_BYTES).alias("room")
    return materialize(
        candidate_keys.join(texts, "doc_id").withColumn(
            "room", least(size_weight, lit(block_documents))
        )
    )


def _assign_blocks(
    members: DataFrame, group_col: str, block_documents: int
) -> DataFrame:
    """Hash-partition each group into a number of blocks proportional to its size."""
    block_counts = members.groupBy(group_col).agg(
        ceil(F.sum("room") / block_documents).alias("n_blocks")
    )
    block = pmod(xxhash64("doc_id"), "n_blocks")
    return join_aggregate(members, block_counts, [group_col]).withColumn("block", block)


def _link_to_leaders(
    members: DataFrame, similarity: SimilarityConfig, block_documents: int
) -> DataFrame:
    """Assign each document a leader and cluster each leader's followers block by block.

    A follower is ``settled`` if its family fits in one block or it is connected to the leader. Two
    settled followers of a leader need no further comparison. The flag is null for leader replicas.
    """
    postings = members.select(
        "doc_id", "room", "typical", explode("prefix").alias("key")
    )
    key_leaders = postings.groupBy("key").agg(
        F.max(struct("typical", "doc_id")).alias("head")
    )
    doc_leaders = (
        join_aggregate(postings, key_leaders, ["key"])
        .groupBy("doc_id", "room")
        .agg(F.max("head")["doc_id"].alias("leader"))
    )
    followers = _assign_blocks(doc_leaders, "leader", block_documents)
    assignments = followers.select("leader", "block", "n_blocks", "doc_id")
    leader_replicas = assignments.withColumns(
        {"n_blocks": lit(0), "doc_id": col("leader")}
    ).distinct()

    def cluster_block(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("n_blocks", "ascending"), ("doc_id", "ascending")])
        roots = cluster_cell(cell, np.arange(len(cell)), similarity)
        n_blocks = cell["n_blocks"].to_numpy()
        is_resolved = pa.array(
            (n_blocks == 1) | (roots == roots[0]), mask=n_blocks == 0
        )
        return pa.table(
            {
                "doc_id": cell["doc_id"],
                "root": roots,
                "leader": cell["leader"],
                "settled": is_resolved,
            }
        )

    return materialize(
        assignments.union(leader_replicas)
        .join(members.select("doc_id", "keys", "text"), "doc_id")
        .groupBy("leader", "block")
        .applyInArrow(
            cluster_block, "doc_id long, root long, leader long, settled boolean"
        )
    )


def _cluster_by_leader(
    contenders: DataFrame, similarity: SimilarityConfig, block_documents: int
) -> tuple[DataFrame, DataFrame]:
    """Return each candidate's ``family`` (leader cluster) and the edges found while clustering.

    Unresolved followers get new leaders while they exceed ``FEW_BLOCKS`` blocks and each pass
    resolves at least 10% of them.
    """

    def build_family_key(pass_no: int) -> Column:
        return struct(lit(pass_no).alias("pass_no"), "leader", "settled").alias(
            "family"
        )

    passes = []
    members = contenders
    n_previous = float("inf")
    while True:
        passes.append(_link_to_leaders(members, similarity, block_documents))
        unresolved = passes[-1].filter(~col("settled"))
        n_unresolved = unresolved.count()
        if not FEW_BLOCKS * block_documents < n_unresolved <= 0.9 * n_previous:
            break
        members = contenders.join(unresolved, "doc_id", "left_semi")
        n_previous = n_unresolved
    families = [
        df.filter("settled").select("doc_id", build_family_key(i))
        for i, df in enumerate(passes)
    ]
    families.append(unresolved.select("doc_id", build_family_key(len(passes))))
    edges = (df.select("doc_id", "root") for df in passes)
    return reduce(DataFrame.union, families), reduce(DataFrame.union, edges)


def _remaining_links(
    contenders: DataFrame,
    families: DataFrame,
    similarity: SimilarityConfig,
    block_documents: int,
) -> DataFrame:
    """Find remaining edges by comparing each document with every family that shares a prefix key."""
    members = families.join(contenders.select("doc_id", "room", "prefix"), "doc_id")
    # Aggregate postings to one row per key and block, so the join is per block, not per document.
    block_postings = materialize(
        _assign_blocks(members, "family", block_documents)
        .withColumn("key", explode("prefix"))
        .groupBy("key", "family", "block", "n_blocks")
        .agg(collect_list("doc_id").alias("posted"))
    )
    target_families = block_postings.select(
        "key", col("family").alias("host"), "n_blocks"
    ).distinct()
    source = struct("family", "block")
    target = struct(col("host").alias("family"), col("host_block").alias("block"))
    side = when(source == target, col("doc_id")).otherwise(
        (source < target).cast("long")
    )
    assignments = (
        join_aggregate(block_postings.drop("n_blocks"), target_families, ["key"])
        .filter((col("host") != col("family")) | ~col("family.settled"))
        .groupBy("family", "block", "host", "n_blocks")
        .agg(array_distinct(flatten(collect_list("posted"))).alias("visitors"))
        .withColumn("doc_id", explode("visitors"))
        .join(contenders.select("doc_id", "keys", "text"), "doc_id")
        .withColumn("host_block", explode(sequence(lit(0), col("n_blocks") - 1)))
        .select(
            to_json(sort_array(array(source, target))).alias("cell"),
            side.alias("side"),
            "doc_id",
            "keys",
            "text",
        )
    )

    def find_edges(cell: pa.Table) -> pa.Table:
        roots = cluster_cell(cell, cell["side"].to_numpy(), similarity)
        edges = pa.table({"doc_id": cell["doc_id"], "root": roots})
        return edges.filter(cell["doc_id"].to_numpy() != roots)

    return assignments.groupBy("cell").applyInArrow(
        find_edges, "doc_id long, root long"
    )


def duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` (the smallest id in its component) and
    ``kept`` (whether it has that id). ``block_documents`` affects task size only, not the result.
    """
    docs = docs.select(col("doc_id").cast("long"), "text")
    sketch_schema = "n_shingles long, fingerprint binary, signature array<long>"
    sketches = materialize(
        map_texts(docs, partial(sketch, similarity=similarity), sketch_schema)
    )
    valid_sketches = sketches.filter(
        (col("n_shingles") > 0) & col("doc_id").isNotNull()
    )

    exact_duplicates = materialize(_find_exact_duplicates(valid_sketches))
    unique_sketches = valid_sketches.join(
        broadcast_if_small(exact_duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    candidates = _find_candidates(docs, unique_sketches, similarity, block_documents)
    families, leader_edges = _cluster_by_leader(candidates, similarity, block_documents)
    remaining_edges = _remaining_links(
        candidates, families, similarity, block_documents
    )

    components = connected_components(
        exact_duplicates.union(leader_edges).union(remaining_edges).toDF("a", "b")
    )
    return sketches.join(components, col("doc_id") == col("node"), "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component", "doc_id").alias("component_id"),
        col("component").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to one row per near-duplicate group, keeping all rows with a null id."""
    groups = duplicate_groups(docs, similarity).filter(col("doc_id").isNotNull())
    duplicate_ids = (
        groups.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    duplicate_ids = broadcast_if_small(duplicate_ids.drop("count"))
    packed_docs = pack_documents(docs)
    unique_rows = packed_docs.join(duplicate_ids, "doc_id", "left_anti")
    repeated_rows = packed_docs.join(
        duplicate_ids.filter("kept"), "doc_id", "left_semi"
    )
    return unpack_documents(unique_rows.union(repeated_rows.dropDuplicates(["doc_id"])))

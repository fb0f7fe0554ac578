"""Near-duplicate detection: SuperMinHash LSH finds candidates, exact Jaccard verifies them, union-find clusters them.

Each distinct shingle set is a node, and nodes with the same band hash share a bucket. Candidate pairs are never
materialized. Instead, nodes are grouped into tiles of bounded size, where a task compares those that share a bucket
and are not yet connected, and emits only edges that merge components. Two passes cover all such pairs:

1. Each neighbourhood (nodes connected through shared buckets) is split into blocks. A block forms a tile together with
   one anchor node from each of its buckets. The anchors let a huge cluster of near duplicates merge in linear time.
2. Where a bucket still spans several components and blocks, the blocks of different components are compared pairwise.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from vocalog.llm.batches import map_texts
from vocalog.llm.components import (
    EDGES_PER_TASK,
    connected_components,
    merge_components,
)
from vocalog.llm.documents import row_key, text_of
from vocalog.llm.places import (
    row_position,
    ensure_row_positions,
    select_kept_distinct,
    with_value_by_position,
)
from vocalog.llm.superminhash import (
    compute_band_keys,
    hash_shingles,
    compute_signatures,
)
from vocalog.operators.joins import lookup_join, salted_join
from vocalog.session import stage

# Per-node overhead added to each text's size, so the block size limit also bounds the number of nodes.
_NODE_BYTES = 1024
_MIXED_MARKER = -1


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Search settings. A match needs a Jaccard similarity of at least `percent` over shingles of `shingle_words` words.

    With 48 bands of 5 values, the false negative rate for a pair at 75% is about two in a million. The last two fields
    bound the work per task and do not affect the result.
    """

    shingle_words: int = 5
    percent: int = 75
    n_bands: int = 48
    band_values: int = 5
    block_bytes: int = 2 * 2**20
    links_per_task: int = EDGES_PER_TASK

    def is_link(self, shared: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return (shared > 0) & (100 * shared >= self.percent * (size_sums - shared))


def find_near_duplicates(
    docs: DataFrame, search: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept`, `row_key` and `place` for each input row.

    Matching documents form connected components. The smallest id (nulls last) identifies the component and is kept.
    Texts shorter than a shingle have one shingle; null texts and texts without words have none and remain singletons.
    Rows with the same id and text get the same result. Empty input gives empty output. Other columns are not read, so
    their names cannot collide. Very long texts are compared in full, using memory proportional to their length. Skewed
    duplicate groups, buckets and components are distributed across tasks.
    """
    docs = ensure_row_positions(docs.select("doc_id", "text"))
    texts = docs.select(
        row_key(), row_position(docs), text_of().cast("binary").alias("text")
    )
    sketches = stage(_compute_sketches(texts, search))
    has_words = col("n_shingles") > 0
    n_rows = count("*").alias("n_rows")
    nodes = stage(
        sketches.filter(has_words)
        .groupBy("fingerprint")
        .agg(
            F.min(struct("row_key", "place", "n_bytes", "bands")).alias("first"), n_rows
        )
        .select(
            monotonically_increasing_id().alias("node"),
            "fingerprint",
            "n_rows",
            "first.*",
        )
    )
    components = _find_components(nodes.drop("n_rows"), texts, search)
    min_keys = stage(
        components.groupBy("component").agg(F.min("row_key").alias("first"), n_rows)
    )
    with_min_key = salted_join(
        components, min_keys, ["component"], "inner", spread_by="node", counts=min_keys
    )
    canonical = nodes.join(with_min_key.select("node", "first"), "node", "left")
    canonical = canonical.select(
        "fingerprint", coalesce("first", "row_key").alias("keeper")
    )
    resolved = salted_join(
        sketches.filter(has_words),
        canonical,
        ["fingerprint"],
        spread_by="place",
        counts=nodes,
    )
    canonical_key = coalesce("keeper", "row_key")
    return resolved.unionByName(
        sketches.filter(~has_words), allowMissingColumns=True
    ).select(
        "row_key.doc_id",
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == col("row_key")).alias("kept"),
        "row_key",
        "place",
    )


def drop_near_duplicates(
    docs: DataFrame, search: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per component found by `find_near_duplicates`."""
    docs = ensure_row_positions(docs)
    return select_kept_distinct(docs, find_near_duplicates(docs, search))


def _compute_sketches(texts: DataFrame, search: NearDuplicateConfig) -> DataFrame:
    def sketch_batch(batch: list[bytes]) -> list:
        shingle_sets = [hash_shingles(text, search.shingle_words) for text in batch]
        bands = compute_band_keys(
            compute_signatures(shingle_sets, search.n_bands * search.band_values),
            search.n_bands,
        )
        return [
            [len(s) for s in shingle_sets],
            [xxhash.xxh3_128_digest(s.tobytes()) for s in shingle_sets],
            list(bands),
        ]

    with_size = texts.withColumn(
        "n_bytes", octet_length("text").cast("long") + _NODE_BYTES
    )
    return map_texts(
        with_size,
        lambda: sketch_batch,
        "n_shingles long, fingerprint binary, bands array<long>",
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, search: NearDuplicateConfig
) -> DataFrame:
    """Return `row_key` and `component` for each `node` that shares a bucket. Only these nodes' texts are shuffled."""
    node_buckets = nodes.select("node", explode("bands").alias("bucket"))
    buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("anchor"), count("*").alias("n_rows")
    )
    shared_buckets = stage(buckets.filter(col("n_rows") > 1))
    members = stage(
        salted_join(
            node_buckets,
            shared_buckets.drop("n_rows"),
            ["bucket"],
            "inner",
            spread_by="node",
            counts=shared_buckets,
        )
    )
    anchor_edges = members.select(col("node").alias("a"), col("anchor").alias("b"))
    neighbourhoods = connected_components(
        anchor_edges, search.links_per_task
    ).withColumnRenamed("component", "neighbourhood")
    candidate_nodes = nodes.join(neighbourhoods, "node")
    candidate_texts = (
        with_value_by_position(texts, candidate_nodes, lit(1))
        .filter("mark = 1")
        .select("place", "text")
    )
    candidates = stage(candidate_nodes.join(candidate_texts, "place"))
    payloads = candidates.select("node", "bands", "text")
    assignments = _assign_blocks(
        candidates.drop("fingerprint", "bands", "text"), "neighbourhood", "node", search
    )

    def cluster_tiles(tile_nodes: DataFrame) -> DataFrame:
        tiles = tile_nodes.distinct().join(payloads, "node").groupBy("tile")
        edges = tiles.applyInArrow(
            lambda tile: _find_spanning_edges(tile, search), "a long, b long"
        )
        return connected_components(stage(edges), search.links_per_task)

    node_and_anchor = explode(array("node", "anchor")).alias("node")
    tile_nodes = members.join(assignments, "node").select(
        node_and_anchor, col("block").alias("tile")
    )
    singletons = {"component": col("node")}
    assignments = stage(
        merge_components(
            assignments.withColumns(singletons),
            cluster_tiles(tile_nodes.withColumns(singletons)),
        )
    )
    unresolved = stage(_filter_unresolved_members(members, assignments))
    if unresolved.isEmpty():
        return assignments
    return merge_components(
        assignments, cluster_tiles(_visits_between_components(unresolved, search))
    )


def _assign_blocks(
    rows: DataFrame, group: str, spread_by: str, search: NearDuplicateConfig
) -> DataFrame:
    """Hash-partition each group into blocks of about `block_bytes`, adding `block` and `is_cut` (group was split)."""
    block_counts = rows.groupBy(group).agg(
        ceil(F.sum("n_bytes") / search.block_bytes).alias("n_parts")
    )
    block_index = pmod(xxhash64(spread_by), col("n_parts"))
    block_id = xxhash64(lit(group), group, block_index)
    with_counts = lookup_join(
        rows, block_counts.filter(col("n_parts") > 1), [group], spread_by="node"
    )
    return with_counts.select(
        *rows.columns,
        block_id.alias("block"),
        col("n_parts").isNotNull().alias("is_cut")
    )


def _filter_unresolved_members(members: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the members of buckets that may contain a pair of nodes not yet connected or compared."""
    split_members = members.join(assignments.filter("is_cut"), "node")
    is_unresolved = (F.min("component") < F.max("component")) & (
        F.min("block") < F.max("block")
    )
    buckets = split_members.groupBy("bucket").agg(
        is_unresolved.alias("varied"), count("*").alias("n_rows")
    )
    buckets = stage(buckets.filter("varied"))
    unresolved = salted_join(
        split_members, buckets, ["bucket"], "inner", spread_by="node", counts=buckets
    )
    return unresolved.select("bucket", "node", "n_bytes", "neighbourhood", "component")


def _visits_between_components(
    members: DataFrame, search: NearDuplicateConfig
) -> DataFrame:
    """Assign each node to one tile per block in which any of its buckets may contain another component.

    Each large component is a separate `side`, whose blocks are never paired with each other. Small components share the
    blocks of one mixed side, so a few outliers next to a huge component replicate it only once per block of outliers.
    """
    nodes = members.drop("bucket").distinct()
    by_component = _assign_blocks(nodes, "component", "node", search)
    large = by_component.filter("is_cut").withColumn("side", col("component"))
    small = by_component.filter(~col("is_cut")).select(nodes.columns)
    mixed = _assign_blocks(small, "neighbourhood", "component", search).withColumn(
        "side", lit(_MIXED_MARKER)
    )
    assignments = stage(
        members.select("bucket", "node").join(large.unionByName(mixed), "node")
    )
    targets = assignments.select(
        "bucket", col("side").alias("host_side"), col("block").alias("host")
    ).distinct()
    targets_by_side = (
        targets.select("bucket", col("host_side").alias("side"))
        .distinct()
        .join(targets, "bucket")
        .filter((col("side") != col("host_side")) | (col("side") == _MIXED_MARKER))
    )
    tile_id = xxhash64(least("block", "host"), greatest("block", "host"))
    return assignments.join(targets_by_side, ["bucket", "side"]).select(
        "node", "component", tile_id.alias("tile")
    )


def _find_spanning_edges(tile: pa.Table, search: NearDuplicateConfig) -> pa.Table:
    """Merge a tile's components on verified matches, returning an edge from each to the lowest id it merged with."""
    shingle_sets = [
        hash_shingles(text, search.shingle_words) for text in tile["text"].to_pylist()
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    bands = (
        tile["bands"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(shingle_sets), -1)
    )
    component = tile["component"].to_numpy().copy()
    # A shingle that occurs in only one node of the tile cannot contribute to an intersection.
    _, shingle_ids, counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    common_ids = [
        ids[counts[ids] > 1] for ids in np.split(shingle_ids, sizes.cumsum()[:-1])
    ]
    n_common = np.array([len(ids) for ids in common_ids])
    in_node = np.zeros(len(counts), bool)
    for node in range(len(shingle_sets) - 1):
        candidates = node + 1 + np.flatnonzero(component[node + 1 :] != component[node])
        candidates = candidates[
            search.is_link(
                np.minimum(n_common[candidates], n_common[node]),
                sizes[candidates] + sizes[node],
            )
        ]
        candidates = candidates[(bands[candidates] == bands[node]).any(axis=1)]
        if not len(candidates):
            continue
        in_node[common_ids[node]] = True
        hits = in_node[
            np.concatenate([common_ids[candidate] for candidate in candidates])
        ]
        in_node[common_ids[node]] = False
        n_shared = np.add.reduceat(
            hits, n_common[candidates].cumsum() - n_common[candidates], dtype=np.int64
        )
        to_merge = component[
            np.append(
                candidates[search.is_link(n_shared, sizes[candidates] + sizes[node])],
                node,
            )
        ]
        component[np.isin(component, to_merge)] = to_merge.min()
    edges = np.unique([tile["component"].to_numpy(), component], axis=1)
    return pa.table(list(edges[:, edges[0] != edges[1]]), names=["a", "b"])

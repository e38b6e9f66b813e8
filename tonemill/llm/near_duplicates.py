"""Cluster near-duplicate documents with an inverted-index join on MinHash coordinates.

1. Collapse all documents with the same shingle set into one node.
2. Index each node by its coordinate-value pairs. With pairs sorted rarest first, two nodes with enough
   collisions must share a pair within a short prefix, so only prefixes are joined (prefix filtering).
3. Partition nodes into size-bounded packs by their hub, the most central node in their posting lists.
   Each task counts collisions within a pack and against its hub, then verifies candidates on the full
   shingle sets. Large clusters are connected through their hub without enumerating all pairs.
4. Nodes that still share a posting list with a different group in another pack probe that pack, so
   no edge is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tonemill.llm.components import connected_components
from tonemill.llm.minhash import CoordinateIndex, MinHashing
from tonemill.llm.tables import (
    repartition_by_weight,
    semi_join_rows,
    row_key,
    materialize,
    select_texts,
    anti_join_rows,
)
from tonemill.llm.words import iter_text_slices
from tonemill.operators.joins import broadcast_if_small, salted_join

PACK_BYTES = 4 << 20

# Per-node overhead in a task, excluding the text. Also limits a pack to a few hundred nodes.
_NODE_BYTES = 8 << 10
_TASK_BYTES = 4 * PACK_BYTES
# Posting lists spanning more packs than this are self-joined in square tiles of about this many packs per side.
_TILE_PACKS = 256


def find_near_duplicates(
    docs: DataFrame, hashing: MinHashing = MinHashing(), pack_bytes: int = PACK_BYTES
) -> DataFrame:
    """Label each document with the minimum ``doc_id`` in its connected component of near duplicates.

    The full ``text`` is tokenized by splitting on ASCII whitespace and lowercasing A-Z. Returns
    ``doc_id, n_shingles, component_id, kept, row_key``, where ``kept`` marks the document with that minimum id.

    Every input row produces one output row, even with a null or duplicate id; a null id is the minimum
    only if its component has no other id. Texts that are null or contain no words have no shingles and
    match nothing. Other columns are ignored.
    """
    signatures = _compute_signatures(docs, hashing)
    min_id_aggs = [
        F.min("row").alias("node"),
        F.min("row_key.doc_id").alias("first_id"),
    ]
    first_row_aggs = [
        min_by(name, "row").alias(name) for name in ("row_key", "weight", "signature")
    ]
    nodes = materialize(
        signatures.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(*min_id_aggs, *first_row_aggs)
    )

    members = _assign_packs(_compute_prefixes(nodes, hashing), nodes, docs, pack_bytes)
    hub_probes = members.select(
        col("hub").alias("node"), "pack", lit(0).alias("shift")
    ).distinct()
    edges = local_edges = materialize(
        _join_packs(members, hub_probes, hashing, among_residents=True)
    )
    probes = _find_candidate_packs(
        members.drop("text").join(local_edges.filter("resident"), "node"), pack_bytes
    )
    if probes is not None:
        edges = local_edges.union(
            _join_packs(members, probes, hashing, among_residents=False)
        )

    components = connected_components(
        edges.select(col("node").alias("a"), col("smallest").alias("b"))
    )
    node_components = nodes.join(components, "node", "left")
    node_components = materialize(
        node_components.select(
            "digest", "first_id", coalesce("component", "node").alias("component")
        )
    )
    min_doc_ids = materialize(
        node_components.groupBy("component").agg(F.min("first_id").alias("smallest"))
    )
    labels = salted_join(node_components, min_doc_ids, "component").select(
        "digest", "smallest"
    )

    labelled_docs = salted_join(
        signatures.select("row_key.doc_id", "row_key", "n_shingles", "digest"),
        labels,
        "digest",
        "left",
    )
    component_id = coalesce("smallest", "doc_id")
    is_canonical = col("doc_id").eqNullSafe(component_id)
    return labelled_docs.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, hashing: MinHashing = MinHashing()
) -> DataFrame:
    """Return the documents marked ``kept`` with all their columns, deduplicated on ``doc_id`` and ``text``."""
    key_counts = find_near_duplicates(docs, hashing).groupBy("row_key", "kept").count()
    duplicate_keys = materialize(key_counts.filter(~col("kept") | (col("count") > 1)))
    repeated_canonical_keys = duplicate_keys.filter("kept")
    if repeated_canonical_keys.isEmpty():
        return anti_join_rows(docs, duplicate_keys)
    return anti_join_rows(docs, duplicate_keys).union(
        semi_join_rows(docs, repeated_canonical_keys).dropDuplicates(["doc_id", "text"])
    )


def _compute_signatures(docs: DataFrame, hashing: MinHashing) -> DataFrame:
    """Return ``row, row_key, weight, n_shingles``, plus ``digest`` and ``signature`` for non-empty shingle sets."""
    result_type = pa.struct(
        {
            "n_shingles": pa.int64(),
            "digest": pa.binary(),
            "signature": pa.list_(pa.int64()),
        }
    )

    def fingerprint_shingles(shingles: np.ndarray) -> tuple:
        if not len(shingles):
            return 0, None, None
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles),
            hashing.signature(shingles),
        )

    @arrow_udf("struct<n_shingles: bigint, digest: binary, signature: array<bigint>>")
    def fingerprint_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(
                list(map(fingerprint_shingles, hashing.shingle_sets(texts))),
                result_type,
            )
            for texts in iter_text_slices(batches)
        )

    weight = octet_length("text").cast("long") + _NODE_BYTES
    signatures = select_texts(docs).select(
        row_key().alias("row_key"),
        weight.alias("weight"),
        fingerprint_texts("text").alias("set"),
    )
    return materialize(
        signatures.select(
            monotonically_increasing_id().alias("row"), "row_key", "weight", "set.*"
        )
    )


def _compute_prefixes(nodes: DataFrame, hashing: MinHashing) -> DataFrame:
    """Return ``node, prefix, centrality`` for nodes with enough shared coordinates to reach the collision threshold.

    Pairs unique to one node sort first but are omitted, since they cannot produce a join match.
    ``centrality`` is a node's total number of collisions with all other nodes.
    """
    postings = nodes.select("node", explode("signature").alias("pair"))
    shared_pairs = materialize(
        postings.groupBy("pair").count().filter(col("count") > 1)
    )
    ranked = (
        salted_join(postings, shared_pairs, "pair")
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct("count", "pair")))["pair"].alias("pairs"),
            F.sum(col("count") - 1).alias("centrality"),
        )
    )
    prefix_length = array_size("pairs") - hashing.min_collisions + 1
    return materialize(
        ranked.filter(prefix_length > 0).select(
            "node", "centrality", F.slice("pairs", 1, prefix_length).alias("prefix")
        )
    )


def _bucket_by_weight(
    rows: DataFrame, key: str, name: str, target_weight: int
) -> DataFrame:
    """Add a column ``name`` that hashes each ``key``'s materialized nodes into buckets of about ``target_weight``."""
    bucket_counts = materialize(
        rows.groupBy(key).agg(ceil(F.sum("weight") / target_weight).alias("n_lots"))
    )
    return (
        salted_join(rows, bucket_counts, key)
        .withColumn(name, pmod(xxhash64("node"), "n_lots"))
        .drop("n_lots")
    )


def _most_central(*fields: str) -> Column:
    return F.max(struct("centrality", "node", *fields))


def _assign_packs(
    prefixes: DataFrame, nodes: DataFrame, docs: DataFrame, pack_bytes: int
) -> DataFrame:
    """Assign each node to a pack, adding ``hub, pack, weight`` and ``text`` columns to ``prefixes``."""
    postings = prefixes.select("node", "centrality", explode("prefix").alias("pair"))
    pair_hubs = materialize(postings.groupBy("pair").agg(_most_central().alias("hub")))
    node_hubs = (
        salted_join(postings, pair_hubs, "pair")
        .groupBy("node")
        .agg(F.max("hub")["node"].alias("hub"))
    )
    nodes = materialize(
        prefixes.join(node_hubs, "node").join(
            nodes.select("node", "row_key", "weight"), "node"
        )
    )
    packed = (
        _bucket_by_weight(nodes, "hub", "lot", pack_bytes)
        .withColumn("pack", xxhash64("hub", "lot"))
        .drop("lot")
    )
    texts = semi_join_rows(docs.select("doc_id", "text"), nodes).select(
        row_key().alias("row_key"), "text"
    )
    return materialize(
        packed.join(texts.dropDuplicates(["row_key"]), "row_key").drop("row_key")
    )


def _find_candidate_packs(members: DataFrame, pack_bytes: int) -> DataFrame | None:
    """Return ``node, pack, shift`` for the other packs each node must probe, or ``None`` if there are none.

    A posting list's ``leader`` is the group of its most central node, and ``strays`` are its nodes outside
    that group. Any two nodes from different groups include at least one such node, so probing the list's
    other packs with them covers every pair that could still merge two groups. Each pack's probes are
    split into size-bounded batches, identified by ``shift``.
    """
    members = materialize(
        members.select("node", "centrality", "prefix", "pack", "group", "weight")
    )
    postings = members.select(
        "node", "centrality", "pack", "group", explode("prefix").alias("pair")
    )
    is_unresolved = (F.min("pack") != F.max("pack")) & (
        F.min("group") != F.max("group")
    )
    posting_lists = postings.groupBy("pair").agg(
        _most_central("group")["group"].alias("leader"), is_unresolved.alias("open")
    )
    posting_lists = materialize(posting_lists.filter("open"))
    if posting_lists.isEmpty():
        return None
    non_leader_nodes = collect_list(
        when(col("group") != col("leader"), col("node"))
    ).alias("strays")
    pack_postings = materialize(
        salted_join(postings, posting_lists, "pair")
        .groupBy("pair", "pack")
        .agg(non_leader_nodes)
    )
    probes = (
        _build_pack_pairs(pack_postings)
        .groupBy("home", "pack")
        .agg(array_distinct(flatten(collect_list("strays"))).alias("strays"))
        .select("pack", explode("strays").alias("node"))
    )
    weighted_probes = materialize(probes.join(members.select("node", "weight"), "node"))
    return _bucket_by_weight(weighted_probes, "pack", "shift", pack_bytes).select(
        "node", "pack", "shift"
    )


def _build_pack_pairs(pack_postings: DataFrame) -> DataFrame:
    """Return ``home, strays, pack``, pairing each pack's non-leader nodes with every other pack in the posting list."""
    tile_counts = pack_postings.groupBy("pair").agg(
        ceil(count("*") / _TILE_PACKS).alias("n_tiles")
    )
    tiled = pack_postings.join(
        broadcast_if_small(materialize(tile_counts.filter(col("n_tiles") > 1))),
        "pair",
        "left",
    )
    n_tiles = coalesce("n_tiles", lit(1))
    pack_tile = pmod(xxhash64("pack"), n_tiles)
    all_tiles = explode(sequence(lit(0), n_tiles - 1))
    sources = tiled.filter(array_size("strays") > 0)
    sources = sources.select(
        "pair",
        col("pack").alias("home"),
        "strays",
        pack_tile.alias("across"),
        all_tiles.alias("down"),
    )
    targets = tiled.select(
        "pair", "pack", all_tiles.alias("across"), pack_tile.alias("down")
    )
    pack_pairs = sources.join(targets, ["pair", "across", "down"])
    return pack_pairs.filter(col("home") != col("pack")).select(
        "home", "strays", "pack"
    )


def _join_packs(
    members: DataFrame, probes: DataFrame, hashing: MinHashing, among_residents: bool
) -> DataFrame:
    """Run a similarity join between each pack's own (``resident``) nodes and the nodes probing it.

    Returns ``node, resident``, plus the minimum (``smallest``) and most central (``group``) node connected to it.
    """

    def cluster_nodes(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by([("centrality", "descending"), ("node", "descending")])
        nodes = batch["node"].to_numpy()
        is_resident = batch["resident"].to_numpy()
        shingle_sets = list(hashing.shingle_sets(batch["text"].combine_chunks()))
        index = CoordinateIndex(
            np.stack([hashing.signature(shingles) for shingles in shingle_sets])
        )
        rows = np.arange(len(nodes))
        groups = np.arange(len(nodes))
        for row in rows if among_residents else rows[~is_resident]:
            eligible = (groups != groups[row]) & (
                rows < row if among_residents else is_resident
            )
            for candidate in (
                index.colliding(row, eligible, hashing.min_collisions)
                if eligible.any()
                else ()
            ):
                if groups[candidate] != groups[row] and hashing.are_near(
                    shingle_sets[row], shingle_sets[candidate]
                ):
                    target_group, source_group = sorted(
                        (groups[row], groups[candidate])
                    )
                    groups[groups == source_group] = target_group
        min_nodes = nodes.copy()
        np.minimum.at(min_nodes, groups, nodes)
        return pa.table(
            {
                "node": nodes,
                "resident": is_resident,
                "group": nodes[groups],
                "smallest": min_nodes[groups],
            }
        )

    columns = ["pack", "shift", "node", "centrality", "weight", "text"]
    if among_residents:
        resident_nodes = members.withColumn("shift", lit(0))
    else:
        resident_nodes = members.join(probes.select("pack", "shift").distinct(), "pack")
    probe_nodes = probes.join(members.withColumnRenamed("pack", "home"), "node").filter(
        col("home") != col("pack")
    )
    all_nodes = resident_nodes.select(*columns, lit(True).alias("resident")).union(
        probe_nodes.select(*columns, lit(False))
    )
    batches = repartition_by_weight(all_nodes, ["pack", "shift"], _TASK_BYTES).groupBy(
        "task", "pack", "shift"
    )
    return batches.applyInArrow(
        cluster_nodes, "node long, resident boolean, group long, smallest long"
    )

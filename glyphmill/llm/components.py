"""Distributed connected components, from an edge list or a pairwise predicate within groups."""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyphmill.llm.arrays import run_starts, rebatch_by_group
from glyphmill.llm.corpus import Batches, prepare_join_side, map_batches
from glyphmill.sources.scratch import materialize

# Approximate number of members (probes) replicated to every block of a split group.
N_PROBES = 12

# A predicate, built per batch, that returns a mask of the candidate rows linked to a given row.
LinkPredicate = Callable[[int, np.ndarray], np.ndarray]
LinkPredicateFactory = Callable[[pa.RecordBatch], LinkPredicate]


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``doc_id`` in a two-column edge list to ``component_id``, the lowest reachable id.

    Component roots are omitted. Alternates small-star and large-star steps (Kiveris et al., 2014),
    which never increase the edge count or need all edges of a high-degree node in one task.
    """
    src, dst = links.columns
    edges = links.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges = materialize(edges.filter("high != low").distinct())
    while not _is_star_forest(edges):
        small_star = _with_lowest_neighbour(edges, "high").selectExpr(
            "if(low = lowest, high, low) AS high", "lowest AS low"
        )
        large_star = _with_lowest_neighbour(small_star, "low")
        edges = materialize(
            large_star.selectExpr("high", "coalesce(lowest, low) AS low").distinct()
        )
    return edges.toDF("doc_id", "component_id")


def _with_lowest_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    """Add the lowest neighbour; bit-inverted join keys force a new shuffle for skew handling."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    lookup = min_neighbours.select(F.bitwise_not("high").alias("key"), "lowest")
    return edges.withColumn("key", F.bitwise_not(node_col)).join(lookup, "key", "left")


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("any(is_leaf) AND count(*) > 1 AS tangled")
    )
    return nodes.filter("tangled").count() == 0


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    test: LinkPredicateFactory,
    block_weight: int,
) -> DataFrame:
    """Return edges spanning each group's components under ``test``, without listing all pairs.

    ``members`` has ``group``, ``doc_id`` and ``weight``; ``payloads`` has ``doc_id`` and the inputs
    of ``test``. Groups exceeding ``block_weight`` are split into blocks that share a few probes.
    Members connected to the largest probe component are *anchored* and need no mutual comparison,
    so large duplicate clusters take linear time. Only the rest are compared against every block.
    """
    sizes = members.groupBy("group").agg(
        F.count("*").alias("n_members"),
        _n_blocks(F.col("weight"), block_weight).alias("n_blocks"),
    )
    grouped = prepare_join_side(
        members.join(prepare_join_side(sizes.filter("n_members > 1")), "group"), 48
    )
    is_probe = F.expr(f"n_blocks > 1 AND pmod(hash(doc_id), n_members) < {N_PROBES}")
    block_ids = (
        "if(flag, sequence(0L, n_blocks - 1), array(pmod(xxhash64(doc_id), n_blocks)))"
    )
    candidates = grouped.join(payloads, "doc_id").withColumn("flag", is_probe)
    block_links = _compute_tile_components(
        candidates,
        F.expr(block_ids),
        payloads,
        partial(_connect_batches, test, _link_via_probes),
    )

    split = block_links.filter("anchored IS NOT NULL")
    if split.filter("NOT anchored").count() == 0:
        return block_links.select("doc_id", "root")
    split = split.select(
        "group", "doc_id", "weight", F.col("anchored").alias("flag")
    ).distinct()
    block_counts = split.groupBy("group").agg(
        _n_blocks(F.expr("if(flag, 0, weight)"), block_weight).alias("n_loose"),
        (_n_blocks(F.col("weight"), block_weight) + 1).alias("n_blocks"),
    )
    unresolved = split.join(
        prepare_join_side(block_counts.filter("n_loose > 0")), "group"
    )
    assignments = prepare_join_side(unresolved, 56).withColumn(
        "block",
        F.expr(
            "if(flag, n_loose + pmod(xxhash64(doc_id), n_blocks - n_loose),"
            " pmod(xxhash64(doc_id), n_loose))"
        ),
    )
    block_pair_ids = F.expr(
        "transform(array_remove(sequence(0L, if(flag, n_loose, n_blocks) - 1), block),"
        " other -> least(block, other) * n_blocks + greatest(block, other))"
    )
    cross_block_links = _compute_tile_components(
        assignments.join(payloads, "doc_id"),
        block_pair_ids,
        payloads,
        partial(_connect_batches, test, _link_via_anchored),
    )
    return block_links.unionByName(cross_block_links).select("doc_id", "root")


def _n_blocks(weight: Column, block_weight: int) -> Column:
    return F.ceil(F.sum(F.least(weight, F.lit(block_weight))) / block_weight)


def _compute_tile_components(
    rows: DataFrame,
    tile_ids: Column,
    payloads: DataFrame,
    batch_fn: Callable[[Batches], Batches],
) -> DataFrame:
    """Replicate each row to its ``tile_ids`` and materialize its component ``root`` per tile."""
    exploded = rows.select(
        "group",
        F.explode(tile_ids).alias("tile"),
        "weight",
        "n_blocks",
        "flag",
        *payloads.columns,
    )
    ordered = exploded.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", "doc_id"
    )
    schema = "group long, doc_id long, weight int, root long, anchored boolean"
    return materialize(map_batches(ordered, batch_fn, schema))


def _connect_batches(
    test: LinkPredicateFactory, solve: Callable, batches: Batches
) -> Batches:
    """Find components per tile. For unsplit groups, ``anchored`` is null and roots are omitted."""
    for batch in rebatch_by_group(batches, ["group", "tile"], "weight", 1 << 21):
        linked = test(batch)
        flags = batch["flag"].to_numpy(zero_copy_only=False)
        roots = np.arange(len(batch))
        anchored = np.zeros(len(batch), bool)
        starts = np.flatnonzero(
            run_starts(batch["group"].to_numpy(), batch["tile"].to_numpy())
        )
        for start, end in pairwise([*starts.tolist(), len(batch)]):
            rows = np.arange(start, end)
            anchored[start:end] = solve(linked, roots, rows, flags[start:end])
        is_single_block = batch["n_blocks"].to_numpy() == 1
        result = batch.select(["group", "doc_id", "weight"])
        result = result.append_column("root", batch["doc_id"].take(roots))
        result = result.append_column(
            "anchored", pa.array(anchored, mask=is_single_block)
        )
        yield result.filter(~is_single_block | (roots != np.arange(len(batch))))


def _link_via_probes(
    linked: LinkPredicate, roots: np.ndarray, rows: np.ndarray, is_probe: np.ndarray
) -> np.ndarray | bool:
    """Link rows and flag anchored ones. A group's blocks share probes, so pick the same anchor."""
    probes = rows[is_probe]
    _flood_fill(linked, roots, probes)
    anchor = np.bincount(roots[probes]).argmax() if len(probes) else None
    _flood_fill(linked, roots, rows)
    return anchor is not None and roots[rows] == roots[anchor]


def _link_via_anchored(
    linked: LinkPredicate, roots: np.ndarray, rows: np.ndarray, anchored: np.ndarray
) -> np.ndarray:
    _flood_fill(linked, roots, rows[~anchored], rows[anchored].tolist())
    return anchored


def _flood_fill(
    linked: LinkPredicate,
    roots: np.ndarray,
    unvisited: np.ndarray,
    stack: list[int] | None = None,
) -> None:
    """Assign connected rows the same root, in place. Visited rows are no longer candidates."""
    while len(unvisited):
        if not stack:
            stack, unvisited = [unvisited[0]], unvisited[1:]
        root = stack[0]
        while stack and len(unvisited):
            is_neighbour = linked(stack.pop(), unvisited)
            roots[unvisited[is_neighbour]] = root
            stack.extend(unvisited[is_neighbour].tolist())
            unvisited = unvisited[~is_neighbour]

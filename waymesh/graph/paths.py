"""Shortest routes, computed by a label-correcting search within each block and label exchange at the ports."""

import math
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from waymesh.functions.frames import union_all
from waymesh.functions.ragged import sizes_to_offsets, sizes_to_run_ids, concat_ranges
from waymesh.graph.blocks import Blocks, Graph
from waymesh.graph.local import Block
from waymesh.sources.scratch import GrowingStage, stage

_LABEL_SCHEMA = pa.schema(
    {
        "search": pa.int64(),
        "node": pa.int64(),
        "source": pa.int64(),
        "distance": pa.float64(),
        "parent": pa.int64(),
    }
)
_LABEL_DDL = "search BIGINT, node BIGINT, source BIGINT, distance DOUBLE, parent BIGINT"

# Within a block, labels are keyed by `cell`: search index * number of nodes + node index.
_MAX_CELLS_PER_BATCH = 1 << 21
_STRIDE_ARCS = 16
# Sentinel parents for a block's incoming labels: already propagated, and newly updated.
_EXTENDED, _NEWS = -2, -1


def shortest_routes(
    graph: Graph,
    seeds: DataFrame,
    *,
    limit: float = math.inf,
    tolerance: float = 0.0,
    targets: DataFrame | None = None,
) -> DataFrame:
    """Return shortest-path labels for the nodes within `limit` of the seeds. Arcs must have a non-negative `weight`.

    Each seed has a `node`, a `source` id that tags its routes, and a `search`. Searches are independent, while
    sources in the same search compete. Each label has those three columns plus the `distance`, the `parent` node and
    the block it was `found_in`. Per search, a node keeps the label of its nearest source and of each lower source id
    within `tolerance` of that distance. If `targets` is given, only those nodes are labelled.

    Labels are exchanged once per block boundary on a shortest route, not once per edge. Only blocks that received
    an improved label are rerun, only their labels are shuffled, and only the improved labels are written.
    """
    blocks = Blocks(graph)
    terminals = (
        seeds.select("node")
        if targets is None
        else seeds.select("node").union(targets.select("node"))
    )
    members = blocks.members().join(
        terminals.distinct().withColumn("is_named", lit(True)), "node", "left"
    )
    ports = stage(
        members.where("is_port OR is_named").select("node", "block", "is_first")
    )

    def search_blocks(
        inbox: DataFrame, emit_interior: bool, block_ids: list[int] | None = None
    ) -> DataFrame:
        def kernel(edges: pa.Table, received: pa.Table) -> pa.Table:
            return _search_block(edges, received, limit, tolerance, emit_interior)

        return blocks.solve(
            kernel, f"{_LABEL_DDL}, found_in INT", union_all(inbox, ports), block_ids
        )

    candidates = seeds.selectExpr(
        "bigint(search)",
        "node",
        "bigint(source)",
        "0D AS distance",
        "bigint(NULL) AS parent",
        "-1 AS found_in",
        "boolean(NULL) AS is_known",
    )
    # Superseded labels can safely stay in the state: anything they dominate is also dominated by their replacement.
    state = GrowingStage()
    for iteration in count():
        accepted = (
            _drop_dominated_labels(candidates, tolerance)
            .where("is_known IS NULL")
            .withColumn("is_known", lit(True))
        )
        delivered, metrics = state.append(
            accepted.join(ports, "node").withColumn("exchange", lit(iteration)),
            active=expr("collect_set(if(found_in != block, block, NULL))"),
        )
        if not (active_blocks := metrics["active"]):
            break
        is_update = expr(f"exchange = {iteration} AND found_in != block")
        inbox = delivered.where(col("block").isin(active_blocks)).withColumn(
            "is_news", is_update
        )
        candidates = union_all(
            inbox.select(*accepted.columns),
            search_blocks(inbox, emit_interior=False, block_ids=active_blocks),
        )
    port_labels = _drop_dominated_labels(delivered.where("is_first"), tolerance).select(
        *_LABEL_SCHEMA.names, "found_in"
    )
    if targets is not None:
        return port_labels.join(targets, "node", "left_semi")
    return port_labels.unionByName(
        search_blocks(delivered.withColumn("is_news", lit(True)), emit_interior=True)
    )


def _drop_dominated_labels(labels: DataFrame, tolerance: float) -> DataFrame:
    """Drop labels more than `tolerance` beyond the nearest, or no closer than one with an equal or lower source id."""
    preceding_window = """OVER (PARTITION BY search, node ORDER BY distance, source, is_known NULLS LAST, parent
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    with_minimums = labels.selectExpr(
        "*",
        f"min(distance) {preceding_window} AS least",
        f"min(source) {preceding_window} AS lowest",
    )
    non_dominated = with_minimums.where(
        f"least IS NULL OR (distance <= least + {tolerance}D AND source < lowest)"
    )
    return non_dominated.drop("least", "lowest")


class _Offers(NamedTuple):
    cell: np.ndarray
    distance: np.ndarray
    source: np.ndarray
    parent: np.ndarray

    @classmethod
    def joined(cls, parts: list[tuple]) -> "_Offers":
        return cls(*map(np.concatenate, zip(*parts)))

    def take(self, rows: np.ndarray) -> "_Offers":
        return _Offers(*(column[rows] for column in self))


class _Labels:
    """The non-dominated labels of each cell. The arrays grow by one layer whenever a cell runs out of slots."""

    def __init__(self, num_cells: int, tolerance: float):
        self.tolerance = tolerance
        self.distance, self.source, self.parent = np.full(
            (1, num_cells), np.inf
        ), *np.zeros((2, 1, num_cells), np.int64)

    def worthwhile(
        self,
        cell: np.ndarray,
        distance: np.ndarray,
        source: np.ndarray,
        parent: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the candidates that no stored label dominates. Ties go to the lower parent."""
        stored_distance = self.distance[:, cell]
        stored_source = self.source[:, cell]
        wins_tie = (
            (stored_distance == distance)
            & (stored_source == source)
            & (self.parent[:, cell] > parent)
        )
        is_dominated = (stored_distance <= distance) & (
            stored_source <= source
        ) & ~wins_tie | (distance > stored_distance + self.tolerance)
        return ~is_dominated.any(axis=0)

    def accept(
        self,
        cell: np.ndarray,
        distance: np.ndarray,
        source: np.ndarray,
        parent: np.ndarray,
    ) -> np.ndarray:
        """Store one non-dominated candidate per cell, replacing the labels it dominates.

        Return a mask of the candidates that are new, as opposed to only winning a tie-break.
        """
        stored_distance = self.distance[:, cell]
        stored_source = self.source[:, cell]
        is_new = ~((stored_distance == distance) & (stored_source == source)).any(
            axis=0
        )
        is_free = (stored_distance >= distance) & (stored_source >= source) | (
            stored_distance > distance + self.tolerance
        )
        self.distance[:, cell] = np.where(is_free, np.inf, stored_distance)
        layer = np.where(
            is_free.any(axis=0), is_free.argmax(axis=0), len(stored_distance)
        )
        if (layer == len(stored_distance)).any():
            self.distance = np.pad(
                self.distance, ((0, 1), (0, 0)), constant_values=np.inf
            )
            self.source, self.parent = (
                np.pad(values, ((0, 1), (0, 0)))
                for values in (self.source, self.parent)
            )
        (
            self.distance[layer, cell],
            self.source[layer, cell],
            self.parent[layer, cell],
        ) = (distance, source, parent)
        return is_new


def _propagate_labels(
    block: Block,
    weights: np.ndarray,
    labels: _Labels,
    candidates: _Offers,
    limit: float,
) -> None:
    """Accept one candidate per cell and relax its outgoing arcs, until no candidate improves a label.

    Candidates far beyond their search's minimum distance are deferred until the frontier reaches them, since most
    would otherwise have to be corrected again.
    """
    num_nodes = len(block.nodes)
    by_tail = np.argsort(block.src, kind="stable")
    out_degree = np.bincount(block.src, minlength=num_nodes)
    arc_offsets = sizes_to_offsets(out_degree)
    heads = block.dst[by_tail]
    weights = weights[by_tail]
    candidate_by_cell = np.zeros(labels.distance.shape[1], np.int64)
    bucket_width = _STRIDE_ARCS * weights.mean()
    while len(candidates.cell):
        threshold = np.full(len(candidate_by_cell) // num_nodes, np.inf)
        deferred = []
        np.minimum.at(
            threshold, candidates.cell // num_nodes, candidates.distance + bucket_width
        )
        while len(candidates.cell):
            eligible = np.flatnonzero(
                labels.worthwhile(*candidates) & (candidates.distance <= limit)
            )
            in_bucket = (
                candidates.distance[eligible]
                <= threshold[candidates.cell[eligible] // num_nodes]
            )
            deferred.append(candidates.take(eligible[~in_bucket]))
            bucket = eligible[in_bucket]
            candidate_by_cell[candidates.cell[bucket]] = bucket
            is_selected = candidate_by_cell[candidates.cell[bucket]] == bucket
            selected = candidates.take(bucket[is_selected])
            pending = candidates.take(bucket[~is_selected])
            tails = selected.cell % num_nodes
            fan_out = out_degree[tails] * (
                labels.accept(*selected) & (selected.parent != _EXTENDED)
            )
            arcs = concat_ranges(arc_offsets[tails], fan_out)
            cell, distance, source, parent = selected._replace(parent=tails).take(
                sizes_to_run_ids(fan_out)
            )
            candidates = _Offers.joined(
                [
                    pending,
                    (
                        cell - parent + heads[arcs],
                        distance + weights[arcs],
                        source,
                        parent,
                    ),
                ]
            )
        candidates = _Offers.joined(deferred)


def _search_block(
    edges: pa.Table,
    received: pa.Table,
    limit: float,
    tolerance: float,
    emit_interior: bool,
) -> pa.Table:
    """Propagate updated port labels through a block. Return interior labels if `emit_interior`, else port labels."""
    block = Block.of(edges)
    weights = edges["weight"].to_numpy()
    num_nodes = len(block.nodes)
    is_output_node = block.marked(received) != emit_interior
    port_labels = received.filter(received["search"].is_valid())
    port_labels = port_labels.filter(
        pc.is_in(
            port_labels["search"],
            port_labels["search"].filter(port_labels["is_news"]).combine_chunks(),
        )
    )
    search, source, distance, node, is_update = (
        port_labels[name].to_numpy()
        for name in ("search", "source", "distance", "node", "is_news")
    )
    searches, search_index = np.unique(search, return_inverse=True)
    results = [_LABEL_SCHEMA.empty_table()]
    batch_size = max(_MAX_CELLS_PER_BATCH // num_nodes, 1)
    for start in range(0, len(searches), batch_size):
        in_batch = search_index // batch_size == start // batch_size
        labels = _Labels(min(batch_size, len(searches)) * num_nodes, tolerance)
        cells = (search_index[in_batch] - start) * num_nodes + np.searchsorted(
            block.nodes, node[in_batch]
        )
        candidates = _Offers(
            cells,
            distance[in_batch],
            source[in_batch],
            np.where(is_update[in_batch], _NEWS, _EXTENDED),
        )
        _propagate_labels(block, weights, labels, candidates, limit)
        output_mask = (
            np.isfinite(labels.distance)
            & (labels.parent >= 0)
            & np.resize(is_output_node, labels.parent.shape)
        )
        search_offset, node_index = np.divmod(np.nonzero(output_mask)[1], num_nodes)
        columns = (
            searches[start + search_offset],
            block.nodes[node_index],
            labels.source[output_mask],
            labels.distance[output_mask],
        )
        results.append(
            pa.table(
                [*columns, block.nodes[labels.parent[output_mask]]],
                schema=_LABEL_SCHEMA,
            )
        )
    rows = pa.concat_tables(results)
    return rows.append_column(
        "found_in", pa.array(np.full(len(rows), edges["block"][0].as_py(), np.int32))
    )

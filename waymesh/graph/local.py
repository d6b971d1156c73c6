"""In-memory graph utilities shared by the kernels that process a single block's edges."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from waymesh.functions.ragged import run_starts


class Block(NamedTuple):
    """A block's sorted node ids, and its edges as indexes into them."""

    nodes: np.ndarray
    src: np.ndarray
    dst: np.ndarray

    @classmethod
    def of(cls, edges: pa.Table) -> "Block":
        nodes, endpoints = np.unique(
            np.r_[edges["src"].to_numpy(), edges["dst"].to_numpy()], return_inverse=True
        )
        return cls(nodes, *np.split(endpoints, 2))

    def marked(self, table: pa.Table) -> np.ndarray:
        """Return a boolean mask of the nodes that appear in the `node` column of `table`."""
        return np.isin(self.nodes, table["node"].to_numpy())


def _union_find(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum index in each node's connected component, and a mask of the spanning forest's edges.

    Repeatedly link each root to its lowest neighbour and compress paths, until no edge connects two trees.
    """
    root = np.arange(num_nodes)
    edge_ids = np.arange(len(src))
    in_forest = np.zeros(len(src), bool)
    while (crosses_trees := src != dst).any():
        src = src[crosses_trees]
        dst = dst[crosses_trees]
        edge_ids = edge_ids[crosses_trees]
        high = np.maximum(src, dst)
        low = np.minimum(src, dst)
        link_edge = np.full(num_nodes, -1)
        np.minimum.at(root, high, low)
        is_selected = root[high] == low
        link_edge[high[is_selected]] = edge_ids[is_selected]
        in_forest[link_edge[link_edge >= 0]] = True
        while ((grandparent := root[root]) != root).any():
            root = grandparent
        src, dst = root[src], root[dst]
    return root, in_forest


def min_connected_index(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum index in each node's connected component, treating edges as undirected."""
    return _union_find(num_nodes, src, dst)[0]


def min_upstream_index(
    num_nodes: int, tails: np.ndarray, heads: np.ndarray
) -> np.ndarray:
    """Return the minimum index that can reach each node. Converges in few passes if indexes are randomly ordered."""
    min_index = np.arange(num_nodes)
    while (improves := min_index[tails] < min_index[heads]).any():
        np.minimum.at(min_index, heads[improves], min_index[tails[improves]])
        min_index = min_index[min_index]
    return min_index


class Forest(NamedTuple):
    """A spanning forest with each node's `root`, `parent` and parent `edge` (-1 if none), and a mask of `used` edges.

    `enters` and `leaves` are a node's entry and exit times in an Euler tour. That interval spans exactly its subtree.
    """

    root: np.ndarray
    parent: np.ndarray
    edge: np.ndarray
    used: np.ndarray
    enters: np.ndarray
    leaves: np.ndarray

    @classmethod
    def of(cls, block: Block, preferred_roots: np.ndarray) -> "Forest":
        """Build a spanning forest of a block.

        The Euler tour is ranked by pointer doubling (Tarjan and Vishkin, 1985), so long chains need no extra passes.
        """
        num_nodes = len(block.nodes)
        order = np.argsort(~preferred_roots, kind="stable")
        rank = np.argsort(order)
        min_rank, in_forest = _union_find(num_nodes, rank[block.src], rank[block.dst])
        root = order[min_rank[rank]]
        edges = np.flatnonzero(in_forest)
        tails = np.column_stack([block.src[edges], block.dst[edges]]).ravel()
        reverse_arc = np.arange(len(tails)) ^ 1
        by_tail = np.argsort(tails, kind="stable")
        starts = run_starts(tails[by_tail])

        # An arc's successor is the one after its reverse arc in the circular adjacency list. The tour ends at its root.
        next_adjacent = np.roll(by_tail, -1)
        nodes = tails[by_tail[starts]]
        next_adjacent[np.roll(starts, -1) - 1] = np.where(
            root[nodes] == nodes, -1, by_tail[starts]
        )
        successor = next_adjacent[np.argsort(by_tail)][reverse_arc]
        remaining_steps = np.ones(len(tails), np.int64)
        while (has_successor := successor >= 0).any():
            remaining_steps = (
                remaining_steps + has_successor * remaining_steps[successor]
            )
            successor = np.where(has_successor, successor[successor], -1)

        downward_arcs = np.flatnonzero(remaining_steps > remaining_steps[reverse_arc])
        child, (parent, edge) = tails[reverse_arc[downward_arcs]], np.full(
            (2, num_nodes), -1
        )
        entry_time = np.full(num_nodes, -len(tails) - 1)
        exit_time = np.zeros(num_nodes, np.int64)
        parent[child], edge[child] = tails[downward_arcs], edges[downward_arcs // 2]
        entry_time[child], exit_time[child] = (
            -remaining_steps[downward_arcs],
            -remaining_steps[reverse_arc[downward_arcs]],
        )
        return cls(root, parent, edge, in_forest, entry_time, exit_time)

    def over_subtrees(
        self, values: np.ndarray, combine: np.ufunc = np.add
    ) -> np.ndarray:
        """Aggregate `values` over each node's subtree, including the node itself, using pointer doubling."""
        totals = values.astype(np.int64)
        ancestor = self.parent
        while (has_ancestor := ancestor >= 0).any():
            combine.at(totals, ancestor[has_ancestor], totals[has_ancestor])
            ancestor = np.where(has_ancestor, ancestor[ancestor], -1)
        return totals


def build_kernel_rows(
    edges: pa.Table, decided: bool, **columns: np.ndarray | pa.Array
) -> pa.Table:
    """Build kernel output rows for `reduce_graph`.

    The block id is used as `locality`, so neighbouring blocks are co-located on the next level.
    """
    num_rows = len(columns["src"])
    locality = np.full(num_rows, edges["block"][0].as_py(), np.int32)
    return pa.table(
        {**columns, "decided": np.full(num_rows, decided), "locality": locality}
    )

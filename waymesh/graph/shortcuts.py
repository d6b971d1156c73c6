"""Preprocess a block's arcs once for many searches that enter through its ports.

Low-degree nodes are contracted into shortcuts until only a small, distance-preserving *core* remains. Only the core is
searched. Distances to the other nodes are then computed in a fixed-order sweep, for many searches at once (Delling,
Goldberg, Nowatzyk and Werneck, 2011).
"""

from typing import NamedTuple

import numpy as np

from waymesh.functions.ragged import (
    bounded_slices,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
)

UNREACHED = 1 << 62

_MAX_SHORTCUTS_PER_NODE = 144
_MIN_CONTRACTED_FRACTION = 0.02
_MAX_DETOURS_PER_BATCH = 1 << 18


class Arcs(NamedTuple):
    """Arcs between node indexes, with positive integer weights."""

    tails: np.ndarray
    heads: np.ndarray
    weights: np.ndarray

    @classmethod
    def joined(cls, parts: list["Arcs"]) -> "Arcs":
        return cls(*map(np.concatenate, zip(*parts)))

    def take(self, rows: np.ndarray | slice) -> "Arcs":
        return Arcs(*(column[rows] for column in self))

    def renumbered(self, new_index: np.ndarray) -> "Arcs":
        return Arcs(new_index[self.tails], new_index[self.heads], self.weights)

    def shortest(self, num_nodes: int) -> "Arcs":
        """Deduplicate parallel arcs by keeping the shortest, drop self-loops, and sort by tail and head."""
        arc_keys = self.tails * num_nodes + self.heads
        order = np.argsort(arc_keys, kind="stable")
        starts = run_starts(arc_keys[order])
        arcs = self.take(order[starts])._replace(
            weights=np.minimum.reduceat(self.weights[order], starts)
        )
        return arcs.take(arcs.tails != arcs.heads)

    def continued(self, next_arcs: "Arcs", arc_offsets: np.ndarray) -> "Arcs":
        """Return the two-hop arcs formed by extending each arc with every outgoing arc of its head.

        `arc_offsets` gives the position in `next_arcs` where each node's outgoing arcs start.
        """
        fan_out = arc_offsets[self.heads + 1] - arc_offsets[self.heads]
        second_hop = concat_ranges(arc_offsets[self.heads], fan_out)
        weights = np.repeat(self.weights, fan_out) + next_arcs.weights[second_hop]
        return Arcs(
            np.repeat(self.tails, fan_out), next_arcs.heads[second_hop], weights
        )


def contract(arcs: Arcs, is_port: np.ndarray) -> tuple[Arcs, list[Arcs]]:
    """Contract low-degree nodes, returning the core and the sweep steps that lead from it to all other nodes.

    `arcs` must be deduplicated and sorted by `Arcs.shortest`. Heads are unique within a step, and no later step
    updates any of that step's tails.
    """
    num_nodes, steps = len(is_port), []
    tie_breaker = np.random.default_rng(0).permutation(num_nodes)
    while True:
        in_degree, out_degree = (
            np.bincount(endpoints, minlength=num_nodes)
            for endpoints in (arcs.heads, arcs.tails)
        )
        has_arcs = in_degree + out_degree > 0
        to_contract = (
            has_arcs
            & ~is_port
            & (in_degree * np.maximum(out_degree, 1) <= _MAX_SHORTCUTS_PER_NODE)
        )
        cost = np.where(
            to_contract, in_degree * out_degree * num_nodes + tie_breaker, UNREACHED
        )
        to_contract[
            np.where(cost[arcs.tails] > cost[arcs.heads], arcs.tails, arcs.heads)
        ] = False
        if to_contract.sum() <= _MIN_CONTRACTED_FRACTION * has_arcs.sum():
            return arcs, steps[::-1]
        incoming_arcs = arcs.take(to_contract[arcs.heads])
        shortcuts = incoming_arcs.continued(arcs, sizes_to_offsets(out_degree))
        by_head, counts = np.argsort(incoming_arcs.heads), in_degree[to_contract]
        starts = sizes_to_offsets(counts)[:-1]
        steps += [
            incoming_arcs.take(by_head[starts[counts > offset] + offset])
            for offset in range(counts.max())
        ]
        remaining_arcs = arcs.take(~(to_contract[arcs.tails] | to_contract[arcs.heads]))
        arcs = _drop_dominated_arcs(
            Arcs.joined([remaining_arcs, shortcuts]).shortest(num_nodes), num_nodes
        )


def _drop_dominated_arcs(arcs: Arcs, num_nodes: int) -> Arcs:
    """Drop arcs that are no shorter than a two-hop detour. Detours through high-degree nodes are not checked."""
    out_degree = np.bincount(arcs.tails, minlength=num_nodes)
    arc_keys = arcs.tails * num_nodes + arcs.heads
    arc_offsets = sizes_to_offsets(out_degree)
    is_needed = np.ones(len(arc_keys), bool)
    first_hops = arcs.take(out_degree[arcs.heads] ** 2 <= 4 * _MAX_SHORTCUTS_PER_NODE)
    for batch in bounded_slices(out_degree[first_hops.heads], _MAX_DETOURS_PER_BATCH):
        detours = first_hops.take(batch).continued(arcs, arc_offsets)
        detour_keys = detours.tails * num_nodes + detours.heads
        direct_arc = np.searchsorted(arc_keys[:-1], detour_keys)
        is_needed[
            direct_arc[
                (arc_keys[direct_arc] == detour_keys)
                & (arcs.weights[direct_arc] >= detours.weights)
            ]
        ] = False
    return arcs.take(is_needed)


def spread(arcs: Arcs, distances: np.ndarray, is_update: np.ndarray) -> None:
    """Relax `distances` (one row per search) in place, starting from the cells flagged in `is_update`.

    `arcs` must be sorted by tail. Labels far beyond their search's minimum distance are deferred until the frontier
    reaches them, since most would otherwise have to be corrected again.
    """
    if not len(arcs.tails):
        return
    num_nodes = distances.shape[1]
    flat_distances = distances.reshape(-1)
    out_degree = np.bincount(arcs.tails, minlength=num_nodes)
    arc_offsets = sizes_to_offsets(out_degree)
    cell_deltas = arcs.heads - arcs.tails
    bucket_width = 2 * int(np.median(arcs.weights))
    cells = np.ravel_multi_index(np.nonzero(is_update), distances.shape)
    scratch = np.empty(len(flat_distances), np.int32)
    while len(cells):
        threshold = np.full(len(distances), UNREACHED)
        deferred = []
        np.minimum.at(
            threshold, cells // num_nodes, flat_distances[cells] + bucket_width
        )
        while len(cells := _deduplicate_indexes(cells, scratch)):
            in_bucket = flat_distances[cells] <= threshold[cells // num_nodes]
            deferred.append(cells[~in_bucket])
            cells = cells[in_bucket]
            tails = cells % num_nodes
            fan_out = out_degree[tails]
            outgoing_arcs = concat_ranges(arc_offsets[tails], fan_out)
            candidates = (
                np.repeat(flat_distances[cells], fan_out) + arcs.weights[outgoing_arcs]
            )
            cells = np.repeat(cells, fan_out) + cell_deltas[outgoing_arcs]
            improved = np.flatnonzero(candidates < flat_distances[cells])
            cells = cells[improved]
            np.minimum.at(flat_distances, cells, candidates[improved])
        cells = np.concatenate(deferred)


def accumulate_subtree_totals(totals: np.ndarray, parent: np.ndarray) -> None:
    """Accumulate subtree sums into `totals` in place, from the leaves up. A root's `parent` is -1."""
    has_parent = parent >= 0
    scratch = np.empty(len(parent), np.int32)
    pending_children = np.bincount(parent[has_parent], minlength=len(parent))
    ready = np.flatnonzero(has_parent & (pending_children == 0))
    while len(ready):
        parent_indexes = parent[ready]
        np.add.at(totals, parent_indexes, totals[ready])
        np.subtract.at(pending_children, parent_indexes, 1)
        ready = _deduplicate_indexes(
            parent_indexes[
                has_parent[parent_indexes] & (pending_children[parent_indexes] == 0)
            ],
            scratch,
        )


def _deduplicate_indexes(indexes: np.ndarray, scratch: np.ndarray) -> np.ndarray:
    """Deduplicate `indexes` without sorting. The `scratch` buffer is overwritten at those indexes."""
    scratch[indexes] = positions = np.arange(len(indexes), dtype=scratch.dtype)
    return indexes[scratch[indexes] == positions]

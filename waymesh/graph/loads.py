"""Count the shortest routes that use each arc, aggregating locally within each block.

The shortest-path trees grow with the graph size times the number of searches, so they are never shuffled. Instead:

1. Compute the distances to each block's ports (its boundary nodes and sources).
2. Count the interior nodes under each port, per block.
3. Aggregate those counts across blocks over the much smaller port-only trees.
4. Add the cross-block totals back into each block and sum over the searches.
"""

import math
from collections.abc import Iterator
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit

from waymesh.functions.frames import union_all
from waymesh.functions.ragged import sizes_to_offsets, run_starts
from waymesh.graph.blocks import Blocks, Graph
from waymesh.graph.local import Block
from waymesh.graph.shortcuts import (
    UNREACHED,
    Arcs,
    accumulate_subtree_totals,
    contract,
    spread,
)
from waymesh.graph.trees import subtree_totals
from waymesh.session import block_edges
from waymesh.sources.scratch import (
    GrowingStage,
    stage,
    stage_with_count,
    stage_measured,
)

_MAX_CELLS_PER_BATCH = 1 << 21
_TOTAL_WEIGHT_UNITS = 1 << 59
_TASKS_PER_UPPER_BLOCK = 8

# A prepared block is one row of array columns. Its nodes are indexed with the ports first, by id, then the rest of
# the core.
_REPLICA_COLUMNS = ("port", "twin_block", "twin_port")
_LOWER_LEVEL_COLUMNS = ("lower_node", "lower_block", "lower_port")
_CORE_COLUMNS = ("sizes", *_REPLICA_COLUMNS, *(f"core_{name}" for name in Arcs._fields))
_INTERIOR_COLUMNS = ("nodes", "steps", *(f"step_{name}" for name in Arcs._fields))
_PREPARED_COLUMNS = (
    *_CORE_COLUMNS,
    *_INTERIOR_COLUMNS,
    *_LOWER_LEVEL_COLUMNS,
    *(f"own_{name}" for name in Arcs._fields),
)

_MESSAGE_DDL = "block INT, search BIGINT, ports ARRAY<INT>, distances ARRAY<BIGINT>, is_news BOOLEAN"
_PORT_TREE_DDL = "search BIGINT, node BIGINT, below BIGINT, parent BIGINT, gate BIGINT, block INT, port INT"
_LOAD_DDL = "src BIGINT, dst BIGINT, routes BIGINT, squares DOUBLE"
_MESSAGE_KEYS = ["block", "search"]


def compute_route_loads(graph: Graph, sources: DataFrame) -> DataFrame:
    """Count the shortest `routes` over each used arc (`src`, `dst`), from every `node` in `sources` to all other nodes.

    `squares` is the sum of the squared per-source counts. Arcs must have a positive `weight`. Ties between equally
    short routes go to the lowest predecessor id, regardless of how the graph is partitioned.
    """
    level = _Level.of(
        Blocks(graph._replace(edges=_quantize_weights(graph.edges))), sources
    )
    blocks = level.blocks
    port_distances = level.port_distances(sources)
    port_trees = blocks.solve(
        _build_port_trees, _PORT_TREE_DDL, port_distances
    ).groupBy("search", "node")
    port_trees = port_trees.agg(
        expr("1 + sum(below) AS routes"),
        expr(
            "min(if(parent IS NULL, NULL, struct(parent, gate, block, port))) AS entry"
        ),
    )
    num_partitions = math.ceil(level.port_count / block_edges(sources.sparkSession))
    partition_expr = f"int(coalesce(entry.block, 0) * {num_partitions}L div {blocks.count}) AS found_in"
    forest = stage(
        port_trees.selectExpr(
            "search",
            "node",
            "routes",
            "entry.gate AS parent",
            "entry.block",
            "entry.port",
            partition_expr,
        )
    )
    totals = subtree_totals(forest, routes="sum").join(
        forest.select(*_MESSAGE_KEYS, "node", "port"), ["search", "node"]
    )
    inflow = totals.where("block IS NOT NULL").groupBy(*_MESSAGE_KEYS)
    inflow = inflow.agg(expr("collect_list(struct(port, routes)) AS flows"))
    inflow = inflow.selectExpr(*_MESSAGE_KEYS, "flows.port AS exits", "flows.routes")
    return blocks.solve(
        _count_routes, _LOAD_DDL, port_distances.join(inflow, _MESSAGE_KEYS, "left")
    )


def _quantize_weights(edges: DataFrame) -> DataFrame:
    """Scale weights to integers with as much precision as 64 bits allow.

    Shortcuts require sums that do not depend on the order of addition, which integers guarantee.
    """
    scale = _TOTAL_WEIGHT_UNITS / 2 ** math.ceil(
        math.log2(edges.agg(F.sum("weight")).first()[0] or 1)
    )
    return edges.selectExpr(
        "src", "dst", "locality", f"greatest(bigint(weight * {scale}D), 1) AS weight"
    )


class _Level(NamedTuple):
    """One level of the block hierarchy: its prepared blocks and their ports, which include the sources.

    `largest_core` is the maximum number of arcs plus ports in any block's core.
    """

    blocks: Blocks
    ports: DataFrame
    port_count: int
    largest_core: int

    @classmethod
    def of(cls, blocks: Blocks, sources: DataFrame) -> "_Level":
        members = blocks.members().join(
            sources.selectExpr("node", "true AS is_source").distinct(), "node", "left"
        )
        port_index_expr = (
            "row_number() OVER (PARTITION BY block ORDER BY node) - 1 AS port"
        )
        ports = members.where("is_port OR is_source").selectExpr(
            "node", "block", "is_source", port_index_expr
        )
        ports, port_count = stage_with_count(ports)
        replicas = ports.join(
            ports.selectExpr("node", "block AS twin_block", "port AS twin_port"), "node"
        )
        schema = ", ".join(
            ["block INT", *(f"{name} ARRAY<BIGINT>" for name in _PREPARED_COLUMNS)]
        )
        max_core_size = expr("coalesce(max(size(core_tails) + sizes[0]), 0)")
        prepared, metrics = stage_measured(
            blocks.solve(_prepare, schema, replicas), largest=max_core_size
        )
        return cls(blocks.holding(prepared), ports, port_count, metrics["largest"])

    def port_distances(self, sources: DataFrame) -> DataFrame:
        """Return `ports` and their `distances` per `block` and `search`, enough to derive every node's distance.

        As many neighbouring cores as fit in one task are merged into a block of the next level, whose distances are
        then pushed down. Cores too large to merge, as in a graph without locality, use message passing instead.
        """
        cores = self.blocks.edges.select("block", *_CORE_COLUMNS)
        spark = sources.sparkSession
        cores_per_block = min(
            block_edges(spark) // max(self.largest_core, 1), self.blocks.count
        )
        if cores_per_block < 2:
            initial_messages = self.ports.where("is_source").selectExpr(
                "block",
                "node AS search",
                "array(port) AS ports",
                "array(0L) AS distances",
                "true AS is_news",
            )
            return (
                initial_messages
                if self.blocks.count == 1
                else _propagate_port_distances(
                    self.blocks.holding(cores), initial_messages
                )
            )
        upper_level = _Level.of(self._joined_cores(cores_per_block), sources)
        # Searches are independent, so replicate each block and hash-partition its searches across several tasks.
        tasks_per_block = min(cores_per_block, _TASKS_PER_UPPER_BLOCK)
        blocks = upper_level.blocks
        replicate_expr = f"explode(sequence(block * {tasks_per_block}, block * {tasks_per_block} + {tasks_per_block - 1})) AS block"
        replicated_blocks = blocks.holding(
            blocks.edges.selectExpr(
                replicate_expr,
                *_CORE_COLUMNS,
                *_INTERIOR_COLUMNS,
                *_LOWER_LEVEL_COLUMNS,
            ),
            blocks.count * tasks_per_block,
        )
        salted_block_id = expr(
            f"block * {tasks_per_block} + pmod(hash(search), {tasks_per_block})"
        )
        return stage(
            replicated_blocks.solve(
                _push_down_distances,
                _MESSAGE_DDL,
                upper_level.port_distances(sources).withColumn(
                    "block", salted_block_id
                ),
            )
        )

    def _joined_cores(self, cores_per_block: int) -> Blocks:
        """Merge groups of cores into next-level blocks, keeping each port as a self-loop with its block and index."""
        endpoint_exprs = (
            f"transform(core_{endpoint}, number -> nodes[int(number)])"
            for endpoint in ("tails", "heads")
        )
        arcs_expr = f"inline(arrays_zip({', '.join(endpoint_exprs)}, core_weights)) AS (src, dst, weight)"
        self_loop_exprs = (
            "node AS src",
            "node AS dst",
            "1L AS weight",
            "block AS lower_block",
            "port AS lower_port",
        )
        edges = union_all(
            self.blocks.edges.selectExpr("block", arcs_expr),
            self.ports.selectExpr("block", *self_loop_exprs),
        )
        upper_block = expr(f"int(block div {cores_per_block})")
        return self.blocks.holding(
            edges.withColumn("block", upper_block),
            math.ceil(self.blocks.count / cores_per_block),
        )


def _propagate_port_distances(cores: Blocks, initial_messages: DataFrame) -> DataFrame:
    """Compute the distances to all ports by passing messages between blocks until convergence.

    A block sends improved distances to the other blocks that share a port, and its full state to itself. Only the
    searches with updates for a block are shuffled to it and rerun.
    """
    outbox, state = initial_messages, GrowingStage()
    for iteration in count():
        messages, metrics = state.append(
            outbox.withColumn("exchange", lit(iteration)),
            active=expr("collect_set(if(is_news, block, NULL))"),
        )
        latest = messages.groupBy(*_MESSAGE_KEYS).agg(
            expr("max(if(is_news, 0, exchange)) AS last_run"),
            expr("max(if(is_news, exchange, -1)) AS last_news"),
        )
        active_blocks = metrics["active"]
        selected_keys = (
            latest.where(f"last_news = {iteration}") if active_blocks else latest
        )
        inbox = (
            messages.join(broadcast(selected_keys), _MESSAGE_KEYS)
            .where("exchange >= last_run")
            .select(*outbox.columns)
        )
        if not active_blocks:
            return inbox
        outbox = cores.solve(_process_messages, _MESSAGE_DDL, inbox, active_blocks)


def _prepare(edges: pa.Table, twins: pa.Table) -> pa.Table:
    block, twins = Block.of(edges), twins.sort_by(
        [("twin_block", "ascending"), ("twin_port", "ascending")]
    )
    num_nodes = len(block.nodes)
    is_port = block.marked(twins)
    original_arcs = Arcs(block.src, block.dst, edges["weight"].to_numpy()).shortest(
        num_nodes
    )
    core, steps = contract(original_arcs, is_port)
    in_core = is_port.copy()
    in_core[core.tails] = in_core[core.heads] = True
    order = np.lexsort((~in_core, ~is_port))
    new_index, (lower_node, *lower_address) = np.argsort(order), _get_lower_level_ports(
        edges
    )
    column_values = (
        [is_port.sum(), in_core.sum()],
        *(twins[name].to_numpy() for name in _REPLICA_COLUMNS),
        *core.renumbered(new_index).shortest(num_nodes),
        block.nodes[order],
        sizes_to_offsets(np.array([len(step.heads) for step in steps], np.int64)),
        *Arcs.joined([original_arcs.take(slice(0)), *steps]).renumbered(new_index),
        new_index[np.searchsorted(block.nodes, lower_node)],
        *lower_address,
        *original_arcs.renumbered(new_index),
    )
    columns = (
        pa.ListArray.from_arrays([0, len(values)], pa.array(values, pa.int64()))
        for values in column_values
    )
    return pa.table([edges["block"][:1], *columns], ["block", *_PREPARED_COLUMNS])


def _get_lower_level_ports(edges: pa.Table) -> list[np.ndarray]:
    """Return the node id, block id and port index of each lower-level port."""
    if "lower_block" not in edges.column_names:
        return list(np.empty((3, 0), np.int64))
    self_loops = (
        edges.select(["src", *_LOWER_LEVEL_COLUMNS[1:]])
        .drop_null()
        .sort_by([(name, "ascending") for name in _LOWER_LEVEL_COLUMNS[1:]])
    )
    return [column.to_numpy() for column in self_loops.columns]


def _flatten_list_column(table: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(table[name]).to_numpy()


def _read_arcs(block: pa.Table, prefix: str) -> Arcs:
    return Arcs(
        *(_flatten_list_column(block, f"{prefix}_{name}") for name in Arcs._fields)
    )


def _batch_searches(
    messages: pa.Table, cells_per_search: int
) -> Iterator[tuple[np.ndarray, pa.Table]]:
    searches = np.unique(messages["search"].to_numpy())
    batch_size = max(_MAX_CELLS_PER_BATCH // max(cells_per_search, 1), 1)
    for start in range(0, len(searches), batch_size):
        batch = searches[start : start + batch_size]
        yield batch, messages.filter(pc.is_in(messages["search"], pa.array(batch)))


def _get_search_port_indexes(
    messages: pa.Table, searches: np.ndarray, ports_column: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the search index and port index for each element of the list column `ports_column`."""
    lengths = pc.list_value_length(messages[ports_column]).fill_null(0).to_numpy()
    return np.repeat(
        np.searchsorted(searches, messages["search"].to_numpy()), lengths
    ), _flatten_list_column(messages, ports_column)


def _get_min_distances(
    messages: pa.Table, searches: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the minimum distances in `messages`, with one row per search and one column per node."""
    distances = np.full((len(searches), num_nodes), UNREACHED)
    np.minimum.at(
        distances,
        _get_search_port_indexes(messages, searches, "ports"),
        _flatten_list_column(messages, "distances"),
    )
    return distances


def _compute_node_distances(
    block: pa.Table, searches: np.ndarray, known: pa.Table
) -> np.ndarray:
    """Compute the distances to all nodes in a block, with one row per node and one column per search."""
    num_core_nodes = _flatten_list_column(block, "sizes")[1]
    steps = _read_arcs(block, "step")
    core_distances = _get_min_distances(known, searches, num_core_nodes)
    spread(_read_arcs(block, "core"), core_distances, core_distances < UNREACHED)
    distances = np.full(
        (len(_flatten_list_column(block, "nodes")), len(searches)), UNREACHED
    )
    distances[:num_core_nodes] = core_distances.T
    for start, end in pairwise(_flatten_list_column(block, "steps")):
        tails, heads, weights = steps.take(slice(start, end))
        distances[heads] = np.minimum(
            distances.take(heads, 0), distances.take(tails, 0) + weights[:, None]
        )
    return distances


def _build_messages(
    searches: np.ndarray,
    distances: np.ndarray,
    blocks: np.ndarray,
    ports: np.ndarray,
    own: int,
) -> pa.Table:
    """Build one message per search and destination block, omitting `UNREACHED` distances.

    The columns of `distances` must be sorted by block. `own` is the id of the sending block.
    """
    search, column = reached = np.nonzero(distances < UNREACHED)
    starts = run_starts(search << 32 | blocks[column])
    dst_blocks = np.int32(blocks[column[starts]])
    offsets = np.r_[starts, len(column)]
    list_columns = (
        pa.ListArray.from_arrays(offsets, values)
        for values in (np.int32(ports[column]), distances[reached])
    )
    return pa.table(
        [dst_blocks, searches[search[starts]], *list_columns, dst_blocks != own],
        [*_MESSAGE_KEYS, "ports", "distances", "is_news"],
    )


def _push_down_distances(block: pa.Table, known: pa.Table) -> pa.Table:
    """Compute the distances to the lower-level ports and return them as messages."""
    nodes, *addresses = (
        _flatten_list_column(block, name) for name in _LOWER_LEVEL_COLUMNS
    )
    results = [
        _build_messages(
            searches,
            _compute_node_distances(block, searches, messages)[nodes].T,
            *addresses,
            own=-1,
        )
        for searches, messages in _batch_searches(
            known, max(len(_flatten_list_column(block, "nodes")), len(nodes))
        )
    ]
    return pa.concat_tables(results or [pa.table({})])


def _process_messages(block: pa.Table, inbox: pa.Table) -> pa.Table:
    """Propagate incoming distance updates through a block's core and return the outgoing messages."""
    (num_ports, num_core_nodes), core, block_id = (
        _flatten_list_column(block, "sizes"),
        _read_arcs(block, "core"),
        block["block"][0].as_py(),
    )
    port, replica_block, replica_port = (
        _flatten_list_column(block, name) for name in _REPLICA_COLUMNS
    )
    outbox = []
    for searches, messages in _batch_searches(inbox, max(num_core_nodes, len(port))):
        distances = _get_min_distances(messages, searches, num_core_nodes)
        already_sent = np.where(
            replica_block == block_id, UNREACHED, distances[:, port]
        )
        spread(
            core,
            distances,
            distances[:, :num_ports]
            < _get_min_distances(
                messages.filter(pc.invert(messages["is_news"])), searches, num_ports
            ),
        )
        to_send = np.where(
            distances[:, port] < already_sent, distances[:, port], UNREACHED
        )
        outbox.append(
            _build_messages(searches, to_send, replica_block, replica_port, block_id)
        )
    return pa.concat_tables(outbox)


class _Trees(NamedTuple):
    """One block's portion of a batch of shortest-path trees, with one row per node and one column per search.

    Each cell holds the node's incoming `arc` and its `parent` as a flat cell index. Both are -1 if it has no parent.
    """

    arc: np.ndarray
    parent: np.ndarray
    ports: int

    @classmethod
    def of(cls, block: pa.Table, searches: np.ndarray, messages: pa.Table) -> "_Trees":
        num_ports = _flatten_list_column(block, "sizes")[0]
        original_arcs = _read_arcs(block, "own")
        num_searches = len(searches)
        distances = _compute_node_distances(block, searches, messages)
        # The original arcs are sorted by tail id, so the first arc on a shortest path has the lowest predecessor id.
        on_shortest_path = distances.take(
            original_arcs.tails, 0
        ) + original_arcs.weights[:, None] == distances.take(original_arcs.heads, 0)
        candidate_arcs, search = np.divmod(
            np.flatnonzero(on_shortest_path), num_searches
        )
        arc = np.full(distances.shape, UNREACHED)
        np.minimum.at(
            arc.reshape(-1),
            original_arcs.heads[candidate_arcs] * num_searches + search,
            candidate_arcs,
        )
        arc[arc == UNREACHED] = -1
        return cls(
            arc,
            np.where(
                arc < 0,
                -1,
                np.r_[original_arcs.tails, 0][arc] * num_searches
                + np.arange(num_searches),
            ),
            num_ports,
        )

    def totals(self, exits: np.ndarray, routes: np.ndarray) -> np.ndarray:
        """Count the interior nodes in each cell's subtree, stopping at ports, and add the `routes` of its `exits`."""
        parent = self.parent.copy()
        parent[: self.ports] = -1
        totals = (parent >= 0).astype(np.int64)
        np.add.at(totals.reshape(-1), self.parent.reshape(-1)[exits], routes)
        accumulate_subtree_totals(totals.reshape(-1), parent.reshape(-1))
        return totals

    def gates(self) -> np.ndarray:
        """Return the cell index of each port cell's nearest ancestor port, or -1 if there is none."""
        ancestors = self.parent[: self.ports].flatten()
        unresolved = np.arange(len(ancestors))
        while len(unresolved := unresolved[ancestors[unresolved] >= len(ancestors)]):
            ancestors[unresolved] = self.parent.reshape(-1)[ancestors[unresolved]]
        return ancestors.reshape(self.ports, -1)


def _iter_tree_batches(
    block: pa.Table, known: pa.Table
) -> Iterator[tuple[np.ndarray, pa.Table, _Trees]]:
    for searches, messages in _batch_searches(
        known,
        (
            len(_flatten_list_column(block, "nodes"))
            + len(_flatten_list_column(block, "own_tails"))
        )
        // 3,
    ):
        yield searches, messages, _Trees.of(block, searches, messages)


def _build_port_trees(block: pa.Table, known: pa.Table) -> pa.Table:
    """Return the number of interior nodes `below` each port, per search.

    If a route reaches the port through this block, its `parent` and `gate` (nearest ancestor port) are also set.
    """
    nodes = _flatten_list_column(block, "nodes")
    results = []
    for searches, _, trees in _iter_tree_batches(block, known):
        descendant_counts = trees.totals(*np.empty((2, 0), np.int64))[: trees.ports]
        ancestor_ports = trees.gates()
        port, search = selected = np.nonzero(
            (descendant_counts > 0) | (ancestor_ports >= 0)
        )
        columns = {
            "search": searches[search],
            "node": nodes[port],
            "below": descendant_counts[selected],
        }
        for name, cells in (
            ("parent", trees.parent[selected]),
            ("gate", ancestor_ports[selected]),
        ):
            columns[name] = pa.array(nodes[cells // len(searches)], mask=cells < 0)
        results.append(
            pa.table(
                columns
                | {
                    "block": pa.repeat(block["block"][0], len(port)),
                    "port": np.int32(port),
                }
            )
        )
    return pa.concat_tables(results or [pa.table({})])


def _count_routes(block: pa.Table, known: pa.Table) -> pa.Table:
    """Compute a block's arc loads, given the `routes` that end at or pass through each of its `exits`."""
    nodes = _flatten_list_column(block, "nodes")
    original_arcs = _read_arcs(block, "own")
    routes = np.zeros(len(original_arcs.tails), np.int64)
    squares = np.zeros(len(original_arcs.tails))
    for searches, messages, trees in _iter_tree_batches(block, known):
        (search, port), exit_routes = _get_search_port_indexes(
            messages, searches, "exits"
        ), _flatten_list_column(messages, "routes")
        totals = trees.totals(port * len(searches) + search, exit_routes)
        totals[: trees.ports] = 0
        totals[port, search] = exit_routes
        arc = trees.arc[totals > 0]
        load = totals[totals > 0]
        np.add.at(routes, arc, load)
        np.add.at(squares, arc, load.astype(float) ** 2)
    is_used = routes > 0
    columns = (
        nodes[original_arcs.tails[is_used]],
        nodes[original_arcs.heads[is_used]],
        routes[is_used],
        squares[is_used],
    )
    return pa.table(list(columns), ["src", "dst", "routes", "squares"])

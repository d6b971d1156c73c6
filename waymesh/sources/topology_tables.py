"""Read and write a topology's ways, nodes and links tables as a consistent set."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from waymesh.session import run_concurrently
from waymesh.sources import schemas
from waymesh.sources.buckets import BucketedLinks
from waymesh.sources.stores import COMPLETE, Replacement, TableStore


class IncompleteTopology(RuntimeError):
    """Raised when a write to the topology tables is in progress or was interrupted."""


@dataclass(frozen=True)
class Topology:
    """Ways, nodes, and the links that list each way's nodes. See `waymesh.sources.schemas` for the columns."""

    ways: DataFrame
    nodes: DataFrame
    links: DataFrame


@dataclass(frozen=True)
class BucketedTopology(Topology):
    """A stored topology whose links are bucketed by node ID."""

    layout: BucketedLinks


@dataclass(frozen=True)
class TopologyNames:
    ways: str = "topo_ways"
    nodes: str = "topo_nodes"
    links: str = "topo_links"

    @property
    def rejects(self) -> str:
        """Name of the table of input rows rejected by the build."""
        return f"{self.ways}_rejects"

    @property
    def status(self) -> str:
        """Name of the note that records whether all three tables come from the same completed run."""
        return f"{self.ways}_status"

    @property
    def origin(self) -> str:
        """Name of the provenance note that records the inputs and settings used to build the tables."""
        return f"{self.ways}_origin"

    def keyed(self, topology: Topology) -> list[tuple[str, DataFrame, tuple[str, ...]]]:
        """Return the name, DataFrame and key columns of each table."""
        return [
            (self.ways, topology.ways, ("way_id",)),
            (self.nodes, topology.nodes, ("node_id",)),
            (self.links, topology.links, ("way_id", "node_id", "position")),
        ]

    def written_by(self, replacement: Replacement) -> Topology:
        return Topology(
            *(replacement.tables[name] for name in (self.ways, self.nodes, self.links))
        )


DEFAULT_NAMES = TopologyNames()


def write_topology(
    store: TableStore, topology: Topology, names: TopologyNames = DEFAULT_NAMES
) -> Topology:
    """Overwrite the three tables as a group and return the stored topology."""
    with store.replacing(names.status) as replacement:
        run_concurrently(
            store.spark,
            *(partial(replacement.write, *table) for table in names.keyed(topology)),
        )
    return names.written_by(replacement)


def read_topology(store: TableStore, names: TopologyNames = DEFAULT_NAMES) -> Topology:
    """Read topology tables, including externally built ones, from one snapshot. Raise if they may be inconsistent."""
    with store.snapshot() as snapshot:
        status = snapshot.note(names.status)
        if status not in (None, COMPLETE):
            raise IncompleteTopology(
                f"{names.ways}, {names.nodes} and {names.links} cannot be used: {status}"
            )
        tables = run_concurrently(
            store.spark,
            partial(
                snapshot.read,
                names.ways,
                schemas.TOPOLOGY_WAYS,
                optional=("arc_uuid", "geom"),
            ),
            partial(snapshot.read, names.nodes, schemas.TOPOLOGY_NODES),
            partial(
                snapshot.read,
                names.links,
                schemas.TOPOLOGY_LINKS,
                optional=("arc_uuid", "lon", "lat"),
            ),
        )
    layout = store.bucketed_links(names.links)
    return BucketedTopology(*tables, layout) if layout else Topology(*tables)

"""Convert geometries, export a topology, import a file, query tables, check dumps, manage releases or run a job."""

import argparse
import inspect
import json
import logging
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from waymesh.config import Config
from waymesh.conversion import convert, export
from waymesh.functions.xml import XmlStyle
from waymesh.plans import all_jobs
from waymesh.plans.input_quality import dump_damage
from waymesh.session import session_builder
from waymesh.sources.database import DatabaseStore
from waymesh.sources.database_merge import MergingStore
from waymesh.sources.dump_script import DumpScript
from waymesh.sources.dumps import DumpStore
from waymesh.sources.osm_import import import_osm
from waymesh.sources.releases import ReleaseStore
from waymesh.sources.single_file import SERIAL_COPY
from waymesh.sources.stores import CatalogStore, FolderStore, TableStore
from waymesh.sources.topology_tables import TopologyNames

_LOCATION_HELP = "a folder of Parquet tables, 'releases:' or 'dumps:' and a folder, a pg_dump .sql, a JDBC URL or 'catalog'"


def open_store(
    spark: SparkSession,
    location: str,
    buckets: int | None = None,
    spool_schema: str | None = None,
    merge: bool = False,
) -> TableStore:
    if location.startswith("jdbc:"):
        return (MergingStore if merge else DatabaseStore)(
            spark, location, spool_schema=spool_schema
        )
    if merge:
        raise ValueError(
            f"{location} is no database, so its tables cannot be merged into"
        )
    if location.startswith("dumps:"):
        return DumpStore(spark, location.removeprefix("dumps:"))
    if location.startswith("releases:"):
        return ReleaseStore(spark, location.removeprefix("releases:"))
    if location.endswith(".sql"):
        return DumpScript(spark, location)
    return (
        CatalogStore(spark, buckets)
        if location == "catalog"
        else FolderStore(spark, location)
    )


def build_parser() -> argparse.ArgumentParser:
    source_parser = argparse.ArgumentParser(add_help=False)
    source_parser.add_argument("-d", "--data", required=True, help=_LOCATION_HELP)
    source_parser.add_argument(
        "--release",
        type=int,
        help="read this release of a 'releases:' folder, not its latest",
    )
    source_parser.add_argument(
        "--spool-schema",
        help="a database schema for running a query or view once, not per reader",
    )
    output_parser = argparse.ArgumentParser(add_help=False, parents=[source_parser])
    output_parser.add_argument(
        "-o", "--output", required=True, help="the OSM XML file to replace"
    )
    output_parser.add_argument(
        "--parts",
        action="store_true",
        help="write a new folder of ordered parts, not one file",
    )
    output_parser.add_argument(
        "--serial-copy",
        action="store_true",
        help="let one process join the file if nothing else can",
    )
    output_parser.add_argument(
        "--user", default=XmlStyle.user, help="the user named on every element"
    )
    output_parser.add_argument(
        "--quotes",
        choices=["drop", "escape"],
        default=XmlStyle.quotes,
        help="double quotes in values",
    )

    main_parser = argparse.ArgumentParser(prog="waymesh", description=__doc__)
    commands = main_parser.add_subparsers(dest="command", required=True)
    convert_parser = commands.add_parser(
        "convert",
        parents=[output_parser],
        help="build the topology tables and export them",
    )
    convert_parser.add_argument(
        "-c", "--config", required=True, type=Path, help="the JSON config"
    )
    convert_parser.add_argument(
        "-t", "--target", help="where the topology tables go, if not beside the inputs"
    )
    convert_parser.add_argument(
        "--buckets",
        type=int,
        help="store the catalog's nodes and links in this many buckets",
    )
    convert_parser.add_argument(
        "--rebuild",
        action="store_true",
        help="build the tables even if they are up to date",
    )
    convert_parser.add_argument(
        "--merge",
        action="store_true",
        help="write only changed rows into a database's tables",
    )
    damage_parser = commands.add_parser(
        "damage",
        parents=[source_parser],
        help="list the unreadable records of dumps by line",
    )
    damage_parser.add_argument(
        "-c",
        "--config",
        required=True,
        type=Path,
        help="the JSON config that names the dumps",
    )
    damage_parser.add_argument(
        "-o", "--output", required=True, help="a new folder for the list"
    )
    export_parser = commands.add_parser(
        "export", parents=[output_parser], help="export three stored topology tables"
    )
    for table in ("nodes", "ways", "links"):
        export_parser.add_argument(table, help=f"the table of {table}")
    import_parser = commands.add_parser(
        "import", parents=[source_parser], help="turn an OSM XML file into raw tables"
    )
    import_parser.add_argument("file", help="any OSM XML 0.6 file")
    for table in ("ways", "points"):
        import_parser.add_argument(table, help=f"the table of {table} to replace")
    query_parser = commands.add_parser(
        "query",
        parents=[source_parser],
        help="store a table or a query's result as Parquet",
    )
    query_parser.add_argument(
        "-o", "--output", required=True, help="a new folder for the rows"
    )
    source_group = query_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--table", help="a table's name")
    source_group.add_argument("--sql", help="query text, which a database runs itself")
    query_parser.add_argument(
        "--using",
        nargs="*",
        default=[],
        help="the tables of a folder that the query text names",
    )
    query_parser.add_argument("--limit", type=int, help="the most rows to take")
    query_parser.add_argument(
        "--split-by",
        help="a column by whose ranges several connections read a database's result",
    )
    releases_parser = commands.add_parser(
        "releases", help="list the releases of a folder, or go back to one"
    )
    releases_parser.add_argument("folder", help="the folder of releases")
    releases_parser.add_argument(
        "--restore", type=int, help="first publish the tables of this release again"
    )
    releases_parser.add_argument(
        "--keep-last",
        type=int,
        help="also list the folders that this many releases do not need",
    )
    jobs = commands.add_parser(
        "job", help="run a ready-made job; 'job --help' describes them all"
    )
    jobs = jobs.add_subparsers(dest="job", metavar="NAME", required=True)
    for name, job in all_jobs().items():
        job_parser = jobs.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        job_parser.add_argument(
            "-d", "--data", required=True, help="the folder of Parquet tables"
        )
        job_parser.add_argument(
            "-o",
            "--output",
            required=True,
            help="the folder for the result and whatever else it writes",
        )
        parameters = inspect.signature(job).parameters
        if parameters.keys() & {"grid", "config"}:
            job_parser.add_argument(
                "-c",
                "--config",
                type=Path,
                help="a conversion's config, whose grid is used",
            )
        for name, parameter in parameters.items():
            if (
                isinstance(parameter.default, int | float | tuple | str | None)
                and name != "output_dir"
            ):
                job_parser.add_argument(
                    f"--{name.replace('_', '-')}",
                    type=(
                        str if parameter.annotation in (str, str | None) else json.loads
                    ),
                    default=parameter.default,
                )
    return main_parser


def _run_job(spark: SparkSession, args: argparse.Namespace) -> str:
    job = all_jobs()[args.job]
    target = FolderStore(spark, args.output)
    table_name = f"{args.job}_result"
    cli_options = vars(args) | {"output_dir": args.output}
    if cli_options.pop("config", None):
        config = Config.from_json(args.config.read_text())
        cli_options |= {"config": config, "grid": config.grid}
    job_options = {
        option: cli_options[option]
        for option in inspect.signature(job).parameters
        if option in cli_options
    }
    result_df = target.replace(table_name, job(spark, args.data, **job_options))
    return f"{result_df.count()} rows written to {target.path(table_name)}"


def _manage_releases(
    store: ReleaseStore, release_to_restore: int | None, keep_last: int | None
) -> str:
    if release_to_restore is not None:
        store.restore(release_to_restore)
    lines, previous_tables = [], {}
    for release in store.history():
        changed_tables = sorted(
            name
            for name, folder in release.tables.items()
            if previous_tables.get(name) != folder
        )
        lines.append(
            f"{release.number} {release.published_at} {', '.join(changed_tables)}"
        )
        previous_tables = release.tables
    unused_folders = [] if keep_last is None else store.superseded(keep_last)
    return "\n".join([*lines, *(f"may expire: {folder}" for folder in unused_folders)])


def _report_skips(
    spark: SparkSession, skipped_nodes_df: DataFrame, output_path: str
) -> str:
    """Write the id and reason of every skipped node next to the output, and return a summary of the first few."""
    path = f"{output_path}.skipped.parquet"
    skipped_nodes_df.write.parquet(path, mode="overwrite")
    stored_df = spark.read.parquet(path)
    preview = "".join(
        f"\n  node {node_id}: {reason}"
        for node_id, reason in stored_df.orderBy("node_id").take(10)
    )
    return f"{stored_df.count()} unlocated nodes skipped, see {path}{preview}"


def _report_corrupt_records(
    spark: SparkSession, corrupt_df: DataFrame, output_path: str
) -> str:
    """Write all corrupt records, and return a summary with the file and line of the first few."""
    corrupt_df.write.parquet(output_path)
    stored_df = spark.read.parquet(output_path)
    errors = (
        stored_df.selectExpr("file", "line", "concat_ws(' in ', problem, field)")
        .orderBy("file", "line")
        .take(10)
    )
    preview = "".join(f"\n  {file}:{line}: {problem}" for file, line, problem in errors)
    return f"{stored_df.count()} unreadable records, see {output_path}{preview}"


def run(spark: SparkSession, args: argparse.Namespace) -> str:
    """Run a parsed command and return a summary of its output."""
    if args.command == "job":
        return _run_job(spark, args)
    if args.command == "releases":
        return _manage_releases(
            ReleaseStore(spark, args.folder), args.restore, args.keep_last
        )
    source = open_store(spark, args.data, spool_schema=args.spool_schema)
    if args.release is not None:
        if not isinstance(source, ReleaseStore):
            raise ValueError(f"{args.data} has no releases to choose from")
        source = source.as_of(args.release)
    if args.command == "import":
        counts = import_osm(args.file, source, args.ways, args.points)
        return "{} ways and {} points imported; {} refs missing, {} relations skipped".format(
            *counts
        )
    if args.command == "damage":
        corrupt_df = dump_damage(source, Config.from_json(args.config.read_text()))
        return _report_corrupt_records(spark, corrupt_df, args.output)
    if args.command == "query":
        source.expose(*args.using)
        result_df = source.fetch(args.table, args.sql, args.limit, args.split_by)
        result_df.write.parquet(args.output)
        return (
            f"{spark.read.parquet(args.output).count()} rows written to {args.output}"
        )
    if args.serial_copy:
        spark.conf.set(SERIAL_COPY, True)
    options = {
        "style": XmlStyle(user=args.user, quotes=args.quotes),
        "single_file": not args.parts,
    }
    if args.command == "convert":
        config = Config.from_json(args.config.read_text())
        target = open_store(
            spark, args.target or args.data, args.buckets, merge=args.merge
        )
        counts = convert(
            config,
            source,
            args.output,
            target=target,
            resume=not args.rebuild,
            **options,
        )
        skipped_summary = f"{target.load(config.outputs.rejects).count()} rows refused, see {config.outputs.rejects}"
    else:
        table_names = TopologyNames(args.ways, args.nodes, args.links)
        counts, skipped_nodes_df = export(source, table_names, args.output, **options)
        skipped_summary = _report_skips(spark, skipped_nodes_df, args.output)
    return f"{counts.nodes} nodes and {counts.ways} ways written to {args.output}; {skipped_summary}"


def main() -> None:
    args = build_parser().parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("waymesh").setLevel(logging.INFO)
    print(run(session_builder().getOrCreate(), args))


if __name__ == "__main__":
    main()

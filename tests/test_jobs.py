"""Compare each deterministic job with its reference implementation and, where available, its SQL equivalent."""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import duckdb
import pytest

from tests.brute_force.tables import ReferenceTables
from tests.comparing import (
    assert_job_schema,
    assert_same_rows,
    get_reference_implementation,
    collect_rows,
)
from tests.odd_tables import SCHEMAS
from waymesh.plans import all_jobs, sql

JOBS = all_jobs()
JOBS_WITH_REFERENCE = [
    name for name, job in JOBS.items() if get_reference_implementation(job)
]
JOBS_WITH_SQL = [name for name in JOBS if files(sql).joinpath(f"{name}.sql").is_file()]

# Jobs that eagerly count rows, assign row numbers or iterate, and so could fail on empty tables.
EAGER_JOBS = """convert_to_osm_xml verify_osm_xml export_osm_pbf zone_extracts tile_export element_counts way_ref_slices
    resolution_sweep prime_sweep tag_rules oneway_components critical_edges nearest_depot stream_changesets""".split()

CASES = [
    *((name, "spark", "odd") for name in JOBS_WITH_REFERENCE),
    *((name, "crowded", "small") for name in JOBS_WITH_REFERENCE),
    *((name, "spark", "empty") for name in EAGER_JOBS),
]


@pytest.fixture(scope="module")
def result_of(request):
    """Yield a function returning a case's rows. Selected cases run concurrently, as one leaves most cores idle."""
    fixtures = {
        name: request.getfixturevalue(name) for case in CASES for name in case[1:]
    }
    callspecs = (
        getattr(item, "callspec", None)
        for item in request.session.items
        if item.module is request.module
    )

    def run_case(job_name, session_fixture, dataset_fixture):
        result_df = JOBS[job_name](fixtures[session_fixture], fixtures[dataset_fixture])
        assert_job_schema(job_name, result_df)
        return collect_rows(result_df)

    pool = ThreadPoolExecutor(4)
    futures = {
        case: pool.submit(run_case, *case)
        for case in dict.fromkeys(spec.params["case"] for spec in callspecs if spec)
    }
    yield lambda case: futures[case].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_reference(case, result_of, request):
    job_name, _, dataset_fixture = case
    assert_same_rows(
        result_of(case),
        get_reference_implementation(JOBS[job_name])(
            ReferenceTables(request.getfixturevalue(dataset_fixture))
        ),
    )


@pytest.mark.parametrize(
    "case", [case for case in CASES if case[0] in JOBS_WITH_SQL], ids="-".join
)
def test_job_matches_sql(case, result_of, request):
    job_name, _, dataset_fixture = case
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(
                f"{request.getfixturevalue(dataset_fixture)}/{table}.parquet"
            ).create_view(table)
        assert_same_rows(
            result_of(case), conn.execute(sql.get_job_sql(job_name)).fetchall()
        )


def test_every_reference_returns_rows_for_edge_case_tables(odd):
    assert [
        name
        for name in JOBS_WITH_REFERENCE
        if not list(get_reference_implementation(JOBS[name])(ReferenceTables(odd)))
    ] == []

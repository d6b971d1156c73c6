"""Tests for single-file writes to an object store, using a mounted directory as a fake bucket."""

from functools import partial

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import settings
from tests.folder_bucket import LEAST_PART, MOST_PART, MOST_PARTS, FolderBucket
from waymesh.sources.files import FileInfo
from waymesh.sources.object_store import ObjectStore, plan_parts, register_object_store
from waymesh.sources.single_file import write_file_per_key, write_single_file

FOLDER = "viewfs://bucket/maps"


def register_viewfs_store(client_factory):
    register_object_store(
        "viewfs", ObjectStore(client_factory, LEAST_PART, MOST_PART, MOST_PARTS)
    )


@pytest.fixture
def bucket(crowded, tmp_path):
    (tmp_path / "objects").mkdir()
    register_viewfs_store(partial(FolderBucket, tmp_path))
    mount_conf = {
        "fs.viewfs.mounttable.bucket.link./maps": f"file://{tmp_path}/objects"
    }
    with settings(crowded, mount_conf | {"fs.viewfs.impl.disable.cache": True}):
        yield FolderBucket(tmp_path)
    register_object_store("viewfs", None)


@given(
    st.lists(st.integers(0, 40), max_size=30), st.integers(1, 9), st.integers(1, 200)
)
def test_plan_parts_respects_store_limits_and_covers_all_bytes_in_order(
    file_sizes, min_part_size, max_parts
):
    files = [FileInfo(*file) for file in enumerate(file_sizes)]
    store = ObjectStore(None, min_part_size, 25, max_parts)
    if sum(file_sizes) > 25 * max_parts:
        with pytest.raises(ValueError, match="larger than"):
            plan_parts(files, store)
        return
    parts = plan_parts(files, store)
    part_sizes = [sum(span.size for span in part) for part in parts]
    assert (
        1 <= len(parts) <= max_parts
        and max(part_sizes) <= 25
        and min(part_sizes[:-1], default=min_part_size) >= min_part_size
    )
    planned = [
        (path, offset)
        for part in parts
        for path, start, size in part
        for offset in range(start, start + size)
    ]
    assert planned == [(path, offset) for path, size in files for offset in range(size)]


def test_writes_one_object_per_key(crowded, bucket):
    lines_df = crowded.range(0, 9000, 1, 7).selectExpr(
        "id div 4400 AS zone", "string(id)"
    )
    write_file_per_key(lines_df, "zone", FOLDER, "zone-{}.txt")
    assert {
        path.name: path.read_text().split() for path in bucket.objects.iterdir()
    } == {
        f"zone-{zone}.txt": [
            str(number) for number in range(9000) if number // 4400 == zone
        ]
        for zone in range(3)
    }


def test_failed_upload_is_aborted_and_preserves_existing_object(
    crowded, bucket, tmp_path
):
    register_viewfs_store(partial(FolderBucket, tmp_path, failing_part=2))
    (bucket.objects / "out.txt").write_text("earlier")
    with pytest.raises(Exception, match="went away"):
        write_single_file(
            crowded.range(0, 9000, 1, 3).selectExpr("string(id)"), f"{FOLDER}/out.txt"
        )
    assert {path.name: path.read_text() for path in bucket.objects.iterdir()} == {
        "out.txt": "earlier"
    }
    assert [call for call, from_driver in bucket.calls() if from_driver] == [
        "create",
        "abort",
    ]

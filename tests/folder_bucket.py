"""Fake S3 client that stores one bucket in a local directory and enforces S3's multipart upload constraints."""

import io
import os
import sys
from hashlib import md5
from pathlib import Path
from uuid import uuid4

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAST_PART, MOST_PART, MOST_PARTS = 2000, 9000, 60


class FolderBucket:
    def __init__(self, root_dir: Path, failing_part=None):
        self.objects = root_dir / "objects"
        self.uploads = root_dir / "uploads"
        self.log = root_dir / "calls.log"
        self.failing_part = failing_part

    def calls(self):
        """Return (operation name, whether the current process made the call) for each logged call."""
        return [
            (call, int(pid) == os.getpid())
            for call, pid in map(str.split, self.log.read_text().splitlines())
        ]

    def _note(self, call):
        with open(self.log, "a") as log:
            log.write(f"{call} {os.getpid()}\n")

    def _object(self, Bucket, Key):
        assert Bucket == "bucket"
        return self.objects / Key.removeprefix("maps/")

    def _range(self, location, byte_range):
        first, last = map(int, byte_range.removeprefix("bytes=").split("-"))
        content = self._object(**location).read_bytes()
        assert 0 <= first <= last < len(content)
        return content[first : last + 1]

    def _store_part(self, body, UploadId, PartNumber, Bucket, Key):
        assert 1 <= PartNumber <= MOST_PARTS and len(body) <= MOST_PART
        if PartNumber == self.failing_part:
            raise ConnectionError("the store went away")
        (self.uploads / UploadId / str(PartNumber)).write_bytes(body)
        return {"ETag": md5(body).hexdigest()}

    def create_multipart_upload(self, Bucket, Key):
        self._note("create")
        (self.uploads / (upload_id := uuid4().hex)).mkdir(parents=True)
        return {"UploadId": upload_id}

    def get_object(self, Range, **location):
        self._note("get")
        return {"Body": io.BytesIO(self._range(location, Range))}

    def upload_part(self, Body, **part):
        self._note("upload")
        return self._store_part(Body, **part)

    def upload_part_copy(self, CopySource, CopySourceRange, **part):
        self._note("copy")
        assert self._object(**CopySource).stat().st_size > LEAST_PART
        return {
            "CopyPartResult": self._store_part(
                self._range(CopySource, CopySourceRange), **part
            )
        }

    def complete_multipart_upload(self, UploadId, MultipartUpload, **location):
        self._note("complete")
        part_numbers, etags = zip(
            *((part["PartNumber"], part["ETag"]) for part in MultipartUpload["Parts"])
        )
        bodies = [
            (self.uploads / UploadId / str(part_number)).read_bytes()
            for part_number in part_numbers
        ]
        assert list(part_numbers) == sorted(set(part_numbers)) and list(etags) == [
            md5(body).hexdigest() for body in bodies
        ]
        assert all(len(body) >= LEAST_PART for body in bodies[:-1])
        self._object(**location).write_bytes(b"".join(bodies))

    def abort_multipart_upload(self, Bucket, Key, UploadId):
        self._note("abort")

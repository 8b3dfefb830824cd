"""Direct file I/O from Spark tasks, for formats that have no Spark writer.

Works on any file system supported by Arrow: mounted file systems, HDFS and common object stores.
"""

import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem

BUFFER_BYTES = 1 << 20


@contextmanager
def replacing_file(uri: str) -> Iterator[BinaryIO]:
    """Write to a hidden staging file and rename on success, so a failed task leaves no partial file at ``uri``."""
    file_system, path = _locate(uri)
    staging_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        staging_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    file_system.move(staging_path, path)


def open_file(uri: str) -> BinaryIO:
    file_system, path = _locate(uri)
    return io.BufferedReader(file_system.open_input_file(path), BUFFER_BYTES)


def _locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to an Arrow file system and path. Spark paths are unencoded; Arrow expects percent-encoding."""
    return FileSystem.from_uri(quote(uri, safe="/:@").replace("s3a://", "s3://", 1))

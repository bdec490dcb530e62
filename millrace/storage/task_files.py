"""Direct file I/O from Python tasks, on storage shared by all executors."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), "/" + uri.removeprefix(
            "file:"
        ).lstrip("/")
    return fs.FileSystem.from_uri(uri)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads. Files on locally mounted storage are memory-mapped."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream and commit the file atomically on success, so task retries are safe."""
    filesystem, path = _resolve_filesystem(uri)
    parent_dir = posixpath.dirname(path)
    staging_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(staging_path) as stream:
        yield stream
    filesystem.move(staging_path, path)

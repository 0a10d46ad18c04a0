"""Files that tasks write and read in shared storage, by their URI."""

from __future__ import annotations

from functools import lru_cache
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import dataset, fs


@lru_cache(maxsize=8)
def _store(scheme: str, authority: str) -> fs.FileSystem:
    if scheme in ("", "file"):
        return fs.LocalFileSystem()
    return fs.FileSystem.from_uri(f"{scheme}://{authority}/")[0]


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``uri`` and the path within it."""
    parts = urlsplit(uri)
    path = parts.path if parts.scheme in ("", "file", "hdfs", "viewfs") else f"{parts.netloc}{parts.path}"
    return _store(parts.scheme, parts.netloc), path


def create(uri: str):
    """A stream that writes a new file, with the folders above it."""
    store, path = located(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return store.open_output_stream(path, compression=None)


@lru_cache(maxsize=64)
def opened(uri: str):
    """A file open for range reads; the last ones used stay open."""
    store, path = located(uri)
    return store.open_input_file(path)


def read_range(uri: str, offset: int, length: int) -> bytes:
    """``length`` bytes of a file from ``offset`` on."""
    return opened(uri).read_at(length, offset)


def read_folder(uri: str, schema: pa.Schema) -> pa.Table:
    """The columns of ``schema`` of all Parquet files in a folder; no rows if it does not exist."""
    store, path = located(uri)
    if store.get_file_info(path).type == fs.FileType.NotFound:
        return schema.empty_table()
    return dataset.dataset(path, schema, format="parquet", filesystem=store).to_table()

"""Files that tasks read and write themselves, in any store that pyarrow reaches (a mount, HDFS, S3, GCS, Azure)."""

import os
from urllib.parse import urlsplit

from pyarrow import fs

# Schemes that Hadoop and pyarrow spell differently.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def to_absolute_path(path: str | os.PathLike) -> str:
    """Return a path that means the same in every process, whatever its working folder."""
    path = os.fspath(path)
    return path.rstrip("/") if urlsplit(path).scheme else os.path.abspath(path)


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the store that holds ``path``, and the path within that store."""
    scheme = urlsplit(path).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(path.removeprefix("file:"))
    return fs.FileSystem.from_uri(
        ARROW_SCHEMES.get(scheme, scheme) + path[len(scheme) :]
    )


def read_file(path: str) -> bytes:
    store, name = resolve_filesystem(path)
    with store.open_input_stream(name, compression=None) as file:
        return file.read()


def write_file(path: str, content: bytes) -> None:
    store, name = resolve_filesystem(path)
    store.create_dir(name.rpartition("/")[0])
    with store.open_output_stream(name, compression=None) as file:
        file.write(content)

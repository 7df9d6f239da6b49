"""Opening files on shared storage from inside tasks."""

from __future__ import annotations

import pyarrow.fs as pafs


def storage_of(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI, and the path within it.

    Plain paths and ``file:`` URIs are local; Hadoop's s3a scheme maps to s3.
    Nothing is percent-decoded: a name is taken as it stands.
    """
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    if "://" not in path:
        return pafs.LocalFileSystem(), path
    scheme, rest = path.split("://", 1)
    scheme = {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme)
    host, _, inner = rest.partition("/")
    if scheme == "s3":
        return pafs.FileSystem.from_uri(f"s3://{host}")[0], f"{host}/{inner}"
    return pafs.FileSystem.from_uri(f"{scheme}://{host}/")[0], "/" + inner

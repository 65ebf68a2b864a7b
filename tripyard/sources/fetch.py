"""Fetchers that open a source file by its listed address.

Fetchers are small picklable objects shipped to executors; each opens one
file as a readable binary stream, so a copy never holds a whole file in
memory. :class:`HttpFetcher` reads over HTTP(S); :class:`MirrorFetcher` reads
a mirror of the source tree on any file system pyarrow can open (local,
HDFS, S3), mapping an address prefix to a root folder.
"""

from __future__ import annotations

import urllib.error
import urllib.request


class FetchTimeout(Exception):
    """The source did not answer in time."""


class HttpFetcher:
    def __init__(self, timeout: float = 30.0, headers: dict | None = None):
        self.timeout = timeout
        self.headers = dict(headers or {})

    def open(self, uri: str):
        request = urllib.request.Request(uri, headers=self.headers)
        try:
            return urllib.request.urlopen(request, timeout=self.timeout)
        except (TimeoutError, urllib.error.URLError) as exc:
            if isinstance(exc, TimeoutError) or isinstance(exc.reason, TimeoutError):
                raise FetchTimeout(f"no answer within {self.timeout:g} s") from exc
            raise


class MirrorFetcher:
    def __init__(self, prefix: str, root: str):
        self.prefix = prefix
        self.root = root.rstrip("/")

    def path_of(self, uri: str) -> str:
        if not uri.startswith(self.prefix):
            raise FileNotFoundError(f"{uri} is outside {self.prefix}")
        return f"{self.root}/{uri[len(self.prefix):].lstrip('/')}"

    def open(self, uri: str):
        filesystem, path = open_location(self.path_of(uri))
        return filesystem.open_input_stream(path)


def split_location(location: str) -> tuple[str, str]:
    """(address of the file system, plain path in it); Spark's ``s3a://`` and ``s3n://`` are S3.

    Only the first part is an address, so file names may hold spaces, ``#`` or ``%``.
    """
    scheme, found, rest = location.partition("://")
    if not found or scheme == "file":
        return "file:///", rest if found else location.removeprefix("file:")
    host, _, path = rest.partition("/")
    return f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{host}", path


def open_location(location: str):
    """(pyarrow file system, path in it) of a local path or an address."""
    from pyarrow import fs

    root, path = split_location(location)
    if root == "file:///":
        return fs.LocalFileSystem(), path
    filesystem, base = fs.FileSystem.from_uri(root)
    return filesystem, f"{base.rstrip('/')}/{path}"

"""Read, write and list files from within a Spark task, on any filesystem that Arrow supports."""

from __future__ import annotations

import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import suppress

from pyarrow import ArrowException, fs

_LOCATION = re.compile(r"(?:([a-z][a-z0-9+.-]*):(?://([^/]*))?)?/*(.*)", re.DOTALL)


class FileStore:
    """Access files relative to a fully qualified ``folder``, or by full path if none is given.

    Connections are cached, so a task connects only once per filesystem or bucket.
    """

    def __init__(self, folder: str = "") -> None:
        self._folder = folder
        self._stores: dict[tuple, tuple[fs.FileSystem, str]] = {}
        self._last_parent: str | None = None

    def can_connect(self) -> bool:
        """Return whether Arrow supports the folder's filesystem and has the required libraries."""
        try:
            self._locate("")
        except (ArrowException, ImportError, OSError, ValueError):
            return False
        return True

    def read(self, path: str) -> bytes | None:
        """Return the contents of a file, or None if it does not exist."""
        filesystem, source_path = self._locate(path)
        try:
            with filesystem.open_input_file(source_path) as stream:
                return stream.read()
        except FileNotFoundError:
            return None

    def info(self, path: str) -> fs.FileInfo:
        """Return the file type, size and modification time for a path."""
        filesystem, source_path = self._locate(path)
        return filesystem.get_file_info(source_path)

    def write(
        self, path: str, content: bytes, modified_micros: int | None = None
    ) -> None:
        """Write to a hidden temp file and rename it, so readers never see a partial file.

        ``modified_micros`` requires a local or mounted filesystem. Others raise ``OSError``.
        """
        filesystem, target_path = self._locate(path)
        if modified_micros is not None and filesystem.type_name != "local":
            raise OSError(
                f"cannot set the modification time of {path} on {filesystem.type_name}; "
                "mount the folder on the executors and name it with file:"
            )
        parent = posixpath.dirname(target_path)
        if parent != self._last_parent:
            filesystem.create_dir(parent)
            self._last_parent = parent
        temp_path = f"{parent}/.{uuid.uuid4().hex}.tmp"
        with filesystem.open_output_stream(temp_path) as stream:
            stream.write(content)
        if modified_micros is not None:
            os.utime(temp_path, ns=(modified_micros * 1000, modified_micros * 1000))
        filesystem.move(temp_path, target_path)

    def entries(self, path: str) -> Iterator[fs.FileInfo]:
        """List a directory non-recursively, yielding nothing if it does not exist.

        Local and mounted directories are scanned lazily; Arrow lists all others eagerly. Names
        that are not valid UTF-8 are skipped, matching Spark's own file listing.
        """
        filesystem, dir_path = self._locate(path)
        if filesystem.type_name != "local":
            yield from filesystem.get_file_info(
                fs.FileSelector(dir_path, allow_not_found=True)
            )
            return
        with suppress(FileNotFoundError), os.scandir(dir_path) as dir_entries:
            for entry in dir_entries:
                with suppress(UnicodeEncodeError):
                    yield filesystem.get_file_info(entry.path)

    def _locate(self, path: str) -> tuple[fs.FileSystem, str]:
        if self._folder:
            if posixpath.normpath(path.lstrip("/")).split("/")[0] == "..":
                raise ValueError(f"{path} lies outside {self._folder}")
            path = posixpath.join(self._folder, path.lstrip("/"))
        scheme, host, relative_path = _LOCATION.fullmatch(path).groups("")
        if (scheme, host) not in self._stores:
            arrow_scheme = {"": "file", "s3a": "s3"}.get(scheme, scheme)
            self._stores[scheme, host] = fs.FileSystem.from_uri(
                f"{arrow_scheme}://{host}/"
            )
        filesystem, root = self._stores[scheme, host]
        return filesystem, posixpath.normpath(posixpath.join(root, relative_path))

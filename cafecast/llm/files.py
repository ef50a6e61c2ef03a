"""Binary files in the shared storage that Spark's checkpoint folder lies in, opened from inside tasks.

Any file system that pyarrow knows by URI works (local or mounted folders, HDFS, object stores).
A task writes under a name of its own attempt and reports that name only once the file is complete,
so a repeated or speculative task never disturbs what another one wrote.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def attempt_path(folder: str, name: str, suffix: str) -> str:
    """A path in ``folder`` that no other attempt of the same task uses."""
    return f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}{suffix}"


def create(path: str):
    """Open ``path`` for writing, making its folder."""
    system, name = _open(path)
    system.create_dir(name.rpartition("/")[0], recursive=True)
    return system.open_output_stream(name, compression=None)  # whatever its name ends in


def read(path: str):
    """Open ``path`` for reading from any position."""
    system, name = _open(path)
    return system.open_input_file(name)

"""Files that tasks write and read by byte range in the shared work folder.

Any store that Arrow can open by its address will do: a mounted folder, HDFS or
an object store.
"""

from __future__ import annotations

import posixpath
import uuid

from pyarrow import fs


def create(folder: str, suffix: str):
    """A new file below ``folder`` under a name of its own, so a task that runs
    again never touches the file of an earlier attempt.  Returns its address and
    an open stream."""
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return posixpath.join(folder, name), store.open_output_stream(posixpath.join(root, name), compression=None)


def open_ranges(address: str):
    """An open file that reads at any offset."""
    store, path = fs.FileSystem.from_uri(address)
    return store.open_input_file(path)

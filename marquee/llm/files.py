"""Files that tasks write to and read from a shared folder.

A task writes a new, uniquely named file for each attempt and reports it in a
manifest table. Readers open only the files a landed manifest names, so what
a lost or repeated attempt leaves behind is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile
from pyarrow.fs import FileSystem


@contextmanager
def new_file(folder: str, stem: str, suffix: str) -> Iterator[tuple[str, NativeFile]]:
    """Open a new file below ``folder`` (a path or a URI) for writing; yields its path and stream."""
    path = f"{folder.rstrip('/')}/{stem}-{uuid.uuid4().hex}{suffix}"
    store, name = FileSystem.from_uri(path)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    with store.open_output_stream(name, compression=None) as out:
        yield path, out


def open_file(path: str) -> NativeFile:
    """Open a file for reading at any place."""
    store, name = FileSystem.from_uri(path)
    return store.open_input_file(name)

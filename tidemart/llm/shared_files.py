"""Binary files that tasks write to, and read from, the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile
from pyarrow import fs
from pyspark.sql import SparkSession

from tidemart.sinks.tables import workspace


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder's address under the shared root, for the files of one run."""
    root = workspace(spark, name)
    scheme, colon, path = root.partition(":/")
    return f"{scheme}:///{path.lstrip('/')}" if colon and not path.startswith("/") else root


@contextmanager
def new_file(folder: str, ending: str) -> Iterator[tuple[str, NativeFile]]:
    """A new file in ``folder``, with its address.

    Every attempt of a task writes a file of its own.  Which files count is told by
    the rows that the tasks return, so an attempt that failed leaves nothing valid.
    """
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{ending}"
    with store.open_output_stream(f"{path}/{name}", compression=None) as out:
        yield f"{folder}/{name}", out


def open_file(address: str) -> NativeFile:
    store, path = fs.FileSystem.from_uri(address)
    return store.open_input_file(path)

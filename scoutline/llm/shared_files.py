"""Files that tasks write to and read from the cluster's shared folder."""

from __future__ import annotations

import mmap
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

import numpy as np
from pyarrow import fs
from pyspark import TaskContext

_ALIGN = 64


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)


@contextmanager
def replacing(folder: str, name: str) -> Iterator[BinaryIO]:
    """A file to write under ``folder`` that takes its name only once it is complete.

    Until then it has a name of the task's own attempt, so attempts never mix.
    """
    store, path = _store(folder)
    store.create_dir(path)
    task = TaskContext.get()
    own = f"{path}/{name}.{task.taskAttemptId() if task else 0}.tmp"
    with store.open_output_stream(own) as out:
        yield out
    store.move(own, f"{path}/{name}")


def save_arrays(folder: str, name: str, arrays: dict[str, np.ndarray]) -> None:
    """Write numpy arrays one after another, each after a line that describes it."""
    with replacing(folder, name) as out:
        at = 0
        for key, a in arrays.items():
            head = f"{key} {a.dtype.str} {len(a)}\n".encode()
            head = head[:-1] + b" " * (-(at + len(head)) % _ALIGN) + b"\n"
            body = np.ascontiguousarray(a).tobytes()
            body += b"\0" * (-len(body) % _ALIGN)
            out.write(head + body)
            at += len(head) + len(body)


def map_arrays(folder: str, name: str) -> dict[str, np.ndarray]:
    """The arrays of ``save_arrays``, memory-mapped.

    A file in a local or mounted folder is mapped where it is. One in an object store is
    copied to an unnamed local file first, which goes when the arrays do.
    """
    store, path = _store(folder)
    if isinstance(store, fs.LocalFileSystem):
        with open(f"{path}/{name}", "rb") as f:
            data = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ)
    else:
        with tempfile.TemporaryFile() as copy, store.open_input_stream(f"{path}/{name}") as source:
            while part := source.read(1 << 24):
                copy.write(part)
            copy.flush()
            data = mmap.mmap(copy.fileno(), 0, access=mmap.ACCESS_READ)
    found, at = {}, 0
    while at < len(data):
        body = data.find(b"\n", at) + 1
        key, kind, size = data[at:body].split()
        found[key.decode()] = np.frombuffer(data, np.dtype(kind.decode()), int(size), body)
        at = body + -(-int(size) * np.dtype(kind.decode()).itemsize // _ALIGN) * _ALIGN
    return found

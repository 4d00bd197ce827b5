"""Numpy arrays in a folder that all workers share, opened as memory maps."""

from __future__ import annotations

import re
import tempfile
import uuid

import numpy as np
from pyarrow import fs


def locate(folder: str) -> tuple[fs.FileSystem, str]:
    if re.match(r"(file:)?/", folder):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def save_array(folder: str, name: str, values: np.ndarray) -> None:
    """Writes one array. A repeated task attempt replaces the file as a whole."""
    store, path = locate(folder)
    store.create_dir(path, recursive=True)
    attempt = f"{path}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(attempt) as out:
        out.write(np.ascontiguousarray(values).data)
    store.move(attempt, f"{path}/{name}")


def open_array(folder: str, name: str, dtype) -> np.ndarray:
    """A read-only memory map of an array, or an empty array if nothing was saved under the
    name; pages are read as they are needed. From a store
    without files of its own, the array is first copied to the worker's disk, and the copy
    goes away with the map."""
    store, path = locate(folder)
    size = store.get_file_info(f"{path}/{name}").size
    if not size:
        return np.zeros(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(f"{path}/{name}", dtype, "r")
    with tempfile.NamedTemporaryFile() as copy, store.open_input_stream(f"{path}/{name}") as source:
        while block := source.read(8 << 20):
            copy.write(block)
        copy.flush()
        return np.memmap(copy.name, dtype, "r")

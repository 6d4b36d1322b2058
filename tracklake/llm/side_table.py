"""Sorted lookup tables that tasks memory-map from the shared folder.

A DataFrame is dealt by ranges of a 64-bit key, and each range is sorted and written
as plain arrays and Arrow files. A task maps only the files whose ranges hold the keys
that it looks up, and searches them by halves. The pages are read on demand and shared
by all tasks of a machine, so no task or driver holds the table, and its size isn't
bounded by memory. A retried task writes a new file; only files named by tasks that
succeeded are used.
"""

from __future__ import annotations

import uuid
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from tracklake.session import materialize, new_work_dir

ROWS_PER_FILE = 5_000_000


def open_output(uri: str):
    """An output stream for a new file in any store that Arrow knows."""
    files, path = fs.FileSystem.from_uri(uri)
    files.create_dir(path.rpartition("/")[0], recursive=True)
    return files.open_output_stream(path)


def open_mapped(uri: str) -> pa.NativeFile:
    """A file to read: memory-mapped where the store is a mounted folder, else opened for random access."""
    files, path = fs.FileSystem.from_uri(uri)
    return pa.memory_map(path) if isinstance(files, fs.LocalFileSystem) else files.open_input_file(path)


def read_all(uri: str) -> pa.Buffer:
    """A whole file, mapped where that's possible."""
    file = open_mapped(uri)
    return file.read_buffer(file.size())


class Range(NamedTuple):
    """One file of a table: its smallest key, its number of rows and where it is."""

    first: int
    rows: int
    path: str


def write_sorted(table: DataFrame, key: str, name: str) -> list[Range]:
    """Write ``table`` in ascending order of its long column ``key``; returns the files in key order. Equal keys share a file.

    Columns of long become plain arrays in files of their own, ``<file>.<column>``.
    """
    table = materialize(table, name)  # counting and sorting read it several times
    folder = new_work_dir(table.sparkSession, name)
    longs = [field.name for field in table.schema if field.dataType.typeName() == "long"]
    others = [field.name for field in table.schema if field.name not in longs]

    def write(batches):
        path, arrays, rest, first, rows = f"{folder}/{uuid.uuid4().hex}", {}, None, None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if first is None:
                first = batch.column(key)[0].as_py()
                arrays = {column: open_output(f"{path}.{column}") for column in longs}
                if others:
                    out = open_output(path)
                    rest = pa.ipc.new_file(out, batch.select(others).schema)
            rows += batch.num_rows
            for column, array in arrays.items():
                array.write(batch.column(column).to_numpy(zero_copy_only=False).tobytes())
            if rest is not None:
                rest.write_batch(batch.select(others))
        for array in arrays.values():
            array.close()
        if rest is not None:
            rest.close()
            out.close()
        if first is not None:
            yield pa.RecordBatch.from_pydict({"first": [first], "rows": [rows], "path": [path]})

    files = max(1, -(-table.count() // ROWS_PER_FILE))
    dealt = table.coalesce(1) if files == 1 else table.repartitionByRange(files, key)
    written = dealt.sortWithinPartitions(key).mapInArrow(write, "first long, rows long, path string").collect()
    return [Range(*row) for row in sorted(written)]


class SideTable:
    """A written table. A row's place counts from the table's begin."""

    def __init__(self, files: tuple[Range, ...]):
        self.files, self.columns = files, {}
        self.firsts = np.array([file.first for file in files], np.int64)
        self.begins = np.cumsum([0] + [file.rows for file in files])

    def part(self, file: int, name: str) -> np.ndarray:
        """A column of long values of one file, read without copying."""
        if (file, name) not in self.columns:
            self.columns[file, name] = np.frombuffer(read_all(f"{self.files[file].path}.{name}"), np.int64)
        return self.columns[file, name]

    def find(self, key: str, values: np.ndarray) -> np.ndarray:
        """The first place of each value in the column that the table is sorted by, -1 where it's missing."""
        out, holder = np.full(len(values), -1, np.int64), np.searchsorted(self.firsts, values, "right") - 1
        for file in np.unique(holder[holder >= 0]).tolist():
            own, keys = np.flatnonzero(holder == file), self.part(file, key)
            at = np.searchsorted(keys, values[own]).clip(0, len(keys) - 1)
            out[own] = np.where(keys[at] == values[own], at + self.begins[file], -1)
        return out

    def take(self, name: str, places: np.ndarray) -> np.ndarray:
        """The values of a column of long values at these places."""
        out, holder = np.zeros(len(places), np.int64), np.searchsorted(self.begins, places, "right") - 1
        for file in np.unique(holder).tolist():
            own = np.flatnonzero(holder == file)
            out[own] = self.part(file, name)[places[own] - self.begins[file]]
        return out

    def matches(self, key: str, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (index into ``wanted``, place) with equal values, in the order of ``wanted``."""
        holder, left, right = np.searchsorted(self.firsts, wanted, "right") - 1, [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for file in np.unique(holder[holder >= 0]).tolist():
            own = np.flatnonzero(holder == file)
            row, place = matches(self.part(file, key), wanted[own])
            left.append(own[row])
            right.append(place + self.begins[file])
        left, right = np.concatenate(left), np.concatenate(right)
        order = np.argsort(left, kind="stable")
        return left[order], right[order]

    def column(self, name: str) -> np.ndarray:
        """A whole column of long values, for tables of bounded size."""
        parts = [self.part(file, name) for file in range(len(self.files))]
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [np.zeros(0, np.int64)])

    @cached_property
    def table(self) -> pa.Table:
        """The columns of other types, for tables of bounded size."""
        return pa.concat_tables([pa.ipc.open_file(open_mapped(file.path)).read_all() for file in self.files]).combine_chunks()

    def __len__(self) -> int:
        return int(self.begins[-1])


@lru_cache(maxsize=6)
def side_table(files: tuple[Range, ...]) -> SideTable:
    """The table in these files, mapped once in each worker process."""
    return SideTable(files)


def matches(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (index into ``wanted``, index into the sorted ``keys``) with equal values."""
    low, high = np.searchsorted(keys, wanted, "left"), np.searchsorted(keys, wanted, "right")
    times = high - low
    left = np.repeat(np.arange(len(wanted)), times)
    return left, np.arange(len(left)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)


def listed_rows(ids: pa.Array, files: tuple[Range, ...], inside: bool = True) -> np.ndarray:
    """Places of the ids that are (or aren't) in the column ``id`` of a sorted side table."""
    return np.flatnonzero((side_table(files).find("id", ids.to_numpy(zero_copy_only=False)) >= 0) == inside)


def without_listed(rows: DataFrame, ids: DataFrame, id_column: str, name: str) -> DataFrame:
    """The rows whose id isn't among ``ids`` (one long column), without a shuffle of the rows. Rows with a null id stay."""
    files = tuple(write_sorted(ids.toDF("id").where("id is not null"), "id", name))

    def run(batches):
        for batch in batches:
            ids = batch.column(id_column).cast(pa.int64()).fill_null(-(2**63))
            yield batch.take(pa.array(listed_rows(ids, files, False)))

    return rows.mapInArrow(run, rows.schema)

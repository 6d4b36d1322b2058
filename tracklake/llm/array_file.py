"""Files of named numeric arrays behind a free payload, read by memory-mapping.

The arrays follow the payload, each at a multiple of 8 bytes; a JSON footer names them
and ends with its own length in 8 bytes.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa

from tracklake.llm.side_table import open_mapped


def finish_file(out: pa.NativeFile, payload: int, arrays: dict[str, np.ndarray], **about) -> None:
    """Write the arrays and the footer after ``payload`` bytes of payload, and close the file."""
    out.write(b"\0" * (-payload % 8))
    at, places = payload + -payload % 8, {}
    for name, values in arrays.items():
        data = values.tobytes()
        places[name] = [values.dtype.str, at, len(values)]
        out.write(data + b"\0" * (-len(data) % 8))
        at += len(data) + -len(data) % 8
    text = json.dumps({"arrays": places, **about}).encode()
    out.write(text + len(text).to_bytes(8, "little"))
    out.close()


class ArrayFile:
    """``about`` has what the writer noted besides the arrays."""

    def __init__(self, uri: str):
        self.file = open_mapped(uri)
        size = self.file.size()
        length = int.from_bytes(self.read(size - 8, 8), "little")
        self.about = json.loads(bytes(self.read(size - 8 - length, length)))

    def read(self, at: int, size: int) -> pa.Buffer:
        self.file.seek(at)
        return self.file.read_buffer(size)

    def array(self, name: str) -> np.ndarray:
        kind, at, length = self.about["arrays"][name]
        return np.frombuffer(self.read(at, length * np.dtype(kind).itemsize), kind)

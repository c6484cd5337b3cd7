"""Helpers shared by the corpus operators: words, text batches and array building.

A word is a run of characters other than the ASCII white space characters
(space, tab, line feed, vertical tab, form feed, carriage return). Python's
``bytes.split`` cuts UTF-8 text at exactly these, so every operator works on
the bytes that Arrow hands over and decodes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Rows handled at a time inside a task, so that a batch of very long texts
#: never exists more than once in memory in its split form.
ROWS_AT_ONCE = 500


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; null becomes the empty text."""
    binary = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [text or b"" for text in column.cast(binary).to_pylist()]


def slices(batch, rows: int = ROWS_AT_ONCE) -> Iterator:
    """Cut a record batch or array into pieces of at most ``rows`` rows."""
    for start in range(0, len(batch), rows):
        yield batch.slice(start, rows)


def struct_array(**columns) -> pa.StructArray:
    """A struct array from named value lists, numpy arrays or Arrow arrays."""
    arrays = [v if isinstance(v, pa.Array) else pa.array(v) for v in columns.values()]
    return pa.StructArray.from_arrays(arrays, names=list(columns))


def code_points(text: bytes) -> int:
    """Number of code points of a UTF-8 text, which is its bytes less continuation bytes."""
    data = np.frombuffer(text, np.uint8)
    return len(data) - int(np.count_nonzero((data & 0xC0) == 0x80))

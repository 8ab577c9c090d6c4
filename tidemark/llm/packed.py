"""Many small values in few rows: numpy arrays as binary columns, for shuffles of billions of items."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def blocks(group: np.ndarray, columns: dict[str, np.ndarray], name: str) -> pa.RecordBatch:
    """Pack values of equal ``group`` into one row of binary columns."""
    order = np.argsort(group, kind="stable")
    groups, at = np.unique(group[order], return_index=True)
    ends = np.append(at, len(group))[1:]
    out = {name: pa.array(groups.astype(np.int64))}
    for key, values in columns.items():
        data, size = values[order].tobytes(), values.itemsize
        out[key] = pa.array([data[a * size : b * size] for a, b in zip(at.tolist(), ends.tolist(), strict=True)], pa.binary())
    return pa.RecordBatch.from_pydict(out)


def unpacked(table: pa.Table, name: str, kind: str) -> np.ndarray:
    """All values of one packed column."""
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)

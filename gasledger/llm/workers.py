"""Arrow helpers for the operators that run Python inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def iter_utf8_values(texts: pa.Array) -> Iterator[bytes]:
    """Yield each string as UTF-8 bytes, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def list_array(values: np.ndarray, lengths: np.ndarray | list[int]) -> pa.ListArray:
    """Build an Arrow list array from consecutive slices of ``values`` with the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(values))

"""Conversion of NumPy results to Arrow arrays for Spark."""

import math

import numpy as np
import pyarrow as pa


def to_list_array(values: np.ndarray) -> pa.Array:
    """Convert to an Arrow list array with one flattened list per entry along the first axis."""
    row_size = math.prod(values.shape[1:])
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1, dtype=np.int32) * row_size, values.ravel()
    )

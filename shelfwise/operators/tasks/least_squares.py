"""Vectorised non-negative least squares (NNLS) for batches of small problems."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_TOLERANCE = 1e-10


def solve_nnls(
    upper_triangles: pa.ListArray, targets: pa.ListArray, dim: int
) -> pa.ListArray:
    """Find the ``x >= 0`` that minimises ``x'Ax - 2b'x`` for each row, using coordinate descent.

    ``upper_triangles`` holds the row-major upper triangle of each positive definite ``A``, and ``targets`` each ``b``.
    """
    b = np.asarray(targets.flatten()).reshape(-1, dim)
    a, (rows, columns) = np.empty((len(b), dim, dim)), np.triu_indices(dim)
    a[:, rows, columns] = a[:, columns, rows] = np.asarray(
        upper_triangles.flatten()
    ).reshape(-1, len(rows))
    solutions = np.zeros_like(b)
    x = np.zeros_like(b)
    active_rows = np.arange(len(b))
    while len(active_rows):
        for i in range(dim):
            step = (b[:, i] - np.vecdot(a[:, i], x)) / a[:, i, i]
            x[:, i] = np.maximum(x[:, i] + step, 0)
        unconverged = np.abs(x - solutions[active_rows]).max(
            axis=1
        ) > _TOLERANCE * x.max(axis=1)
        solutions[active_rows] = x
        a = a[unconverged]
        b = b[unconverged]
        x = x[unconverged]
        active_rows = active_rows[unconverged]
    return pa.FixedSizeListArray.from_arrays(solutions.ravel(), dim).cast(
        pa.list_(pa.float64())
    )

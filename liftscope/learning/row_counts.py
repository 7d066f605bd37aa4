"""Contingency tables of training rows, for models with few bins in total, such as those fitted on two level scores.

With binary labels and weights, the number of cells depends on the bins and not on the row count. A single pass
counts the rows in each cell, and these counts are sufficient statistics for training at any dataset size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from liftscope.learning.predictors import Points
from liftscope.learning.training import RegressionSpec, TrainingSet, target_columns
from liftscope.learning.tree_growth import Block
from liftscope.operators.array_sums import Batches, KeyedArrays, to_matrix, sum_arrays
from liftscope.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True, eq=False)
class RowCounts:
    """A sparse contingency table whose axes are the features, group, fold and targets.

    ``cells`` holds the flat indices of the non-empty cells and ``copies`` holds their row counts.
    """

    shape: tuple[int, ...]
    n_targets: int
    cells: np.ndarray
    copies: np.ndarray

    def block(self) -> Block:
        """Return a block with one row per non-empty cell and the counts appended as the last target."""
        coords, flat_indices = [], self.cells
        for axis_size in reversed(self.shape):
            flat_indices, coord = np.divmod(flat_indices, axis_size)
            coords.insert(0, coord)
        *bins, fold = coords[: -self.n_targets]
        targets = np.array([*coords[-self.n_targets :], self.copies], float)
        return Block(
            np.array(bins, np.min_scalar_type(max(self.shape) - 1)),
            targets,
            fold,
            self.cells,
        )


def count_rows(
    training: TrainingSet, regressions: Sequence[RegressionSpec], max_cells: int
) -> RowCounts | None:
    """Count the regressions' training rows per cell. Return None for too many cells or a non-binary target."""
    binners = training.space.binners
    targets = target_columns(regressions)
    shape = (
        *training.space.n_bins,
        training.groups,
        training.folds,
        *[2] * len(targets),
    )
    if (n_cells := math.prod(shape)) > max_cells:
        return None

    def count_partition(batches: Batches) -> KeyedArrays:
        """Count rows per cell, with one extra cell for rows that have a non-binary target."""
        counts = np.zeros(n_cells + 1, np.int64)
        for batch in batches:
            points = Points.from_matrix(to_matrix(batch["x"], len(binners)), binners)
            target_values = to_matrix(batch["targets"], len(targets)).T
            cells = np.zeros(len(batch), np.intp)
            coords = [
                *points.bins,
                batch["t"].to_numpy(),
                batch["fold"].to_numpy(),
                *(target_values == 1),
            ]
            for coord, axis_size in zip(coords, shape):
                cells = cells * axis_size + coord
            np.add.at(
                counts,
                np.where(np.isin(target_values, (0, 1)).all(axis=0), cells, n_cells),
                1,
            )
        yield 0, counts

    row_filter = " OR ".join(
        dict.fromkeys(regression.condition(training) for regression in regressions)
    )
    counts = sum_arrays(
        training.encoded(targets).filter(row_filter),
        count_partition,
        training.partitions,
    ).get(0)
    if counts is None or counts[n_cells]:
        return None
    return RowCounts(shape, len(targets), np.flatnonzero(counts), counts[counts > 0])

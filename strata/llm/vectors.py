"""What the vector operators share: usable vectors, classes of equal ones, and Arrow arrays as matrices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.grouping import bounded_sample


def has_direction(vector: str) -> Column:
    """True for a vector that is not NULL, not all zeros and has finite components only."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~broken & F.exists(vector, lambda x: F.coalesce(x != 0, F.lit(False))), F.lit(False))


def matrix(column: pd.Series) -> np.ndarray:
    """A column of equally long vectors as rows of doubles."""
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.zeros((0, 0))


def unit_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def sample_matrix(table: DataFrame, vector: str, rows: int) -> np.ndarray:
    """Unit vectors of a bounded sample of equally long vectors."""
    found = bounded_sample(table.select(vector), F.col(vector), rows).toPandas()[vector]
    return unit_rows(matrix(found)) if len(found) else np.zeros((0, 1))


def lengths_of(table: DataFrame, vector: str) -> list[int]:
    """The different lengths of the vectors, smallest first."""
    return sorted(r[0] for r in table.select(F.size(vector)).distinct().collect())

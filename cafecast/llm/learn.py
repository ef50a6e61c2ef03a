"""What the trained text classifiers share: bounded training samples and Adam steps in numpy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Adam:
    """Adam steps for a set of arrays that are updated in place."""

    def __init__(self, arrays: list[np.ndarray], rate: float):
        self.arrays, self.rate, self.steps = arrays, rate, 0
        self.first = [np.zeros_like(x) for x in arrays]
        self.second = [np.zeros_like(x) for x in arrays]

    def step(self, gradients: list[np.ndarray]) -> None:
        self.steps += 1
        scale = self.rate * np.sqrt(1 - 0.999 ** self.steps) / (1 - 0.9 ** self.steps)
        for x, g, m, v in zip(self.arrays, gradients, self.first, self.second, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            x -= scale * m / (np.sqrt(v) + 1e-8)


def hash_sample(rows: DataFrame, columns: list[str], limit: int) -> DataFrame:
    """At most ``limit`` rows, drawn evenly by a hash of ``columns`` and the same in every run."""
    share = min(1.0, 1.2 * limit / max(1, rows.count()))
    draw = F.xxhash64(F.lit("sample"), *columns)
    return rows.where(F.pmod(draw, F.lit(1 << 30)) < int(share * (1 << 30))).orderBy(draw).limit(limit)

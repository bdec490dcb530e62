"""Deterministic, hash-based random sampling as Spark SQL expression strings.

Spark's ``rand`` depends on how rows are partitioned. These samples depend only on a seed, a name and
integer keys such as a row id. They are SQL strings rather than Columns because a vector needs hundreds
of operations, and building each through the JVM gateway takes longer than running a small job.
"""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from millrace.functions.numeric import array_sql


@dataclass(frozen=True)
class Draws:
    """Seeded sampler with independent values per name and key combination. Keys are SQL expressions."""

    seed: int | str

    def _salt(self, name: str) -> int:
        return int.from_bytes(
            hashlib.sha256(f"{self.seed}/{name}".encode()).digest()[:7], "big"
        )

    def child(self, name: int | str) -> "Draws":
        """Derive a sampler that is independent of this one."""
        return Draws(f"{self.seed}/{name}")

    def once(self, name: str, *keys: int) -> np.random.Generator:
        """Return a seeded NumPy generator for model parameters and other sampling outside SQL."""
        return np.random.default_rng([self._salt(name), *keys])

    def table(self, name: str, rows: np.ndarray, width: int) -> np.ndarray:
        """Return ``width`` uniform samples on [0, 1) per row index, independent of the other rows requested."""
        bits = (rows[:, None] * width + np.arange(width) + self._salt(name)).astype(
            np.uint64
        )
        for _ in range(3):
            bits *= np.uint64(0x9E3779B97F4A7C15)
            bits ^= bits >> np.uint64(29)
        return (bits >> np.uint64(11)) * 2.0**-53

    def uniform(self, name: str, *keys: str) -> str:
        """Return SQL for a uniform sample on [0, 1)."""
        bits = (
            f"shiftrightunsigned(xxhash64({self._salt(name)}L, {', '.join(keys)}), 11)"
        )
        return f"({bits} * {2.0**-53!r}D)"

    def integer(self, bound: int, name: str, *keys: str) -> str:
        """Return SQL for a uniform integer from 0 to ``bound - 1``."""
        return f"bigint({self.uniform(name, *keys)} * {bound})"

    def normal(self, name: str, *keys: str) -> str:
        """Return SQL for a standard normal sample, using the Box-Muller transform."""
        radius = f"sqrt(-2 * ln(1 - {self.uniform(f'{name}/radius', *keys)}))"
        return (
            f"({radius} * cos({math.tau!r}D * {self.uniform(f'{name}/angle', *keys)}))"
        )

    def weighted(self, probabilities: Sequence[float], name: str, *keys: str) -> str:
        """Return SQL that samples an index with the given ``probabilities`` by binary search on the CDF."""
        levels = max(1, math.ceil(math.log2(len(probabilities))))
        lower_bounds = np.full(2**levels, 2.0)
        lower_bounds[: len(probabilities)] = np.cumsum(probabilities) - probabilities
        steps = ", ".join(str(2**level) for level in reversed(range(levels)))
        reaches_bound = (
            f"{self.uniform(name, *keys)} >= {array_sql(lower_bounds)}[found + step]"
        )
        return f"aggregate(array({steps}), 0, (found, step) -> if({reaches_bound}, found + step, found))"

    def binomial(self, n_trials: int, probability: float, name: str, *keys: str) -> str:
        """Return SQL for a binomial sample, using one uniform sample instead of one per trial."""
        successes = np.arange(n_trials)
        pmf_ratios = (
            (n_trials - successes) / (successes + 1) * probability / (1 - probability)
        )
        log_pmf = n_trials * math.log1p(-probability) + np.cumsum(
            np.log(np.append(1.0, pmf_ratios))
        )
        return self.weighted(np.exp(log_pmf), name, *keys)

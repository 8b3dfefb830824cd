"""Minimum covariance determinant (MCD) estimation for any number of pools of points, using only SQL expressions.

A pool's estimate is the mean and covariance of its most concentrated half, found by concentration steps
(C-steps; Rousseeuw and Van Driessen, 1999) from three deterministic initial estimates, and then reweighted.
Each step is one aggregation with map-side combining, so it tolerates arbitrarily skewed pool sizes.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, least, lit, log2, struct

from reviewlens.llm.joins import broadcast_if_small
from reviewlens.sources.storage import materialize

ESTIMATES_PER_TASK = 1_000
MAX_BROADCAST_ESTIMATES = 50_000
MIN_GAIN = 0.005
REWEIGHTING_COVERAGE = 0.975
BINS_PER_OCTAVE = 8


def chi_square_cdf(value: float, dof: int) -> float:
    half, shape = value / 2, dof / 2
    return sum(
        math.exp((shape + k) * math.log(half) - half - math.lgamma(shape + k + 1))
        for k in range(1000)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 1000.0
    while high - low > 1e-10:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


@dataclass(frozen=True)
class MinimumCovarianceDeterminant:
    """Robust mean and covariance estimator for rows of ``pool`` and ``point``.

    ``point`` is an array with one finite value per entry of ``least_spreads``, the minimum standard deviations.
    Their squares are added to the diagonal of each covariance matrix, which keeps it invertible when a feature
    is constant across most of a pool. ``support`` is the fraction of each pool assumed to be inliers.
    """

    least_spreads: Sequence[float]
    support: float = 0.5

    def __post_init__(self):
        if not 0.5 <= self.support < 1 or min(self.least_spreads) <= 0:
            raise ValueError(f"{self} is out of range")

    def fit(self, points: DataFrame) -> DataFrame:
        """Return the ``center``, covariance ``log_det`` and ``whitening`` matrix for each ``pool``."""
        initial_estimates = materialize(self._starts(points))
        # After aggregating into distance bins, the work scales with the number of estimates rather than points.
        num_partitions = initial_estimates.count() // ESTIMATES_PER_TASK + 1
        active = initial_estimates.coalesce(num_partitions)
        converged = []
        # The loop terminates: an estimate stays active only while its determinant shrinks by a fixed factor,
        # and least_spreads puts a lower bound on the determinant.
        while not converged or active.count():
            updated = materialize(
                self._concentrate(self.attach(points, active)).coalesce(num_partitions)
            )
            has_improved = col("log_det") < col("last_log_det") - MIN_GAIN
            converged.append(updated.filter(~has_improved))
            active = updated.filter(has_improved)

        raw_estimates = materialize(
            _select_best_estimates(
                reduce(DataFrame.union, converged), ["pool"]
            ).coalesce(num_partitions)
        )
        inliers = self.attach(points, raw_estimates).filter(
            self.squared_distance() <= self.cutoff(REWEIGHTING_COVERAGE)
        )
        sums = inliers.groupBy("pool").agg(*self._sums())
        return materialize(self._estimates(sums, ["pool"], REWEIGHTING_COVERAGE))

    def attach(
        self, points: DataFrame, estimates: DataFrame, how: str = "inner"
    ) -> DataFrame:
        return points.join(
            broadcast_if_small(estimates, MAX_BROADCAST_ESTIMATES), "pool", how
        )

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance of each ``point`` from the estimate joined to it."""
        whitened = (
            " + ".join(
                f"whitening[{i}][{j}] * (point[{j}] - center[{j}])"
                for j in range(i + 1)
            )
            for i in self._axes
        )
        return expr(" + ".join(f"pow({value}, 2)" for value in whitened))

    def cutoff(self, coverage: float) -> float:
        """Return the squared distance threshold containing a ``coverage`` fraction of normally distributed points."""
        return chi_square_quantile(coverage, len(self._axes))

    @property
    def _axes(self) -> range:
        return range(len(self.least_spreads))

    def _terms(self) -> dict[str, str]:
        products = {
            f"s_{i}_{j}": f"point[{i}] * point[{j}]"
            for i in self._axes
            for j in range(i + 1)
        }
        return {"n": "1D"} | {f"s_{i}": f"point[{i}]" for i in self._axes} | products

    def _sums(self) -> list[Column]:
        return [expr(f"sum({term}) AS {name}") for name, term in self._terms().items()]

    def _starts(self, points: DataFrame) -> DataFrame:
        """Return three initial estimates per pool.

        These are the classical estimate, a spherical estimate centred on the medians, and the lowest-determinant
        half from splitting at each feature's median. The last is robust to outliers clustered on one side.
        Values are rounded to bound the memory used by the median aggregation.
        """
        spreads = list(enumerate(self.least_spreads))
        rounded = [
            f"rint(point[{i}] * 8 / {spread}D) * {spread}D / 8" for i, spread in spreads
        ]
        medians = expr(
            f"array({', '.join(f'median({value})' for value in rounded)}) AS medians"
        )
        pool_stats = materialize(points.groupBy("pool").agg(*self._sums(), medians))

        split_predicates = ", ".join(
            f"{value} {op} medians[{i}]"
            for i, value in enumerate(rounded)
            for op in ("<=", ">=")
        )
        split_sums = (
            self.attach(points, pool_stats.select("pool", "medians"))
            .selectExpr(
                "pool",
                "point",
                f"posexplode(array({split_predicates})) AS (side, inside)",
            )
            .filter("inside")
            .groupBy("pool", lit("half").alias("start"), "side")
            .agg(*self._sums())
        )
        subset_sums = split_sums.unionByName(
            pool_stats.withColumn("start", lit("whole")), allowMissingColumns=True
        )
        fitted = _select_best_estimates(
            self._estimates(subset_sums, ["pool", "start"], coverage=1),
            ["pool", "start"],
        )
        diagonal_rows = ", ".join(
            f"array({'0D, ' * i}{1 / spread}D)" for i, spread in spreads
        )
        spherical = pool_stats.selectExpr(
            "pool",
            "'ball' AS start",
            "medians AS center",
            f"array({diagonal_rows}) AS whitening",
        )
        return spherical.unionByName(fitted.drop("log_det")).withColumn(
            "log_det", lit(math.inf)
        )

    def _concentrate(self, points: DataFrame) -> DataFrame:
        """Run one C-step: refit on the ``support`` fraction of points closest to the current estimate.

        Points are aggregated into narrow distance bins to avoid sorting a whole pool. The bin at the
        support boundary gets a fractional weight, which also weights tied points equally.
        """
        keys = ["pool", "start", "last_log_det"]
        distance_bin = floor(
            log2(self.squared_distance() + 0.01) * BINS_PER_OCTAVE
        ).alias("ring")
        bin_sums = points.groupBy(
            "pool", "start", col("log_det").alias("last_log_det"), distance_bin
        ).agg(*self._sums())
        window = Window.partitionBy(*keys)
        remaining_support = (
            floor(F.sum("n").over(window) * self.support)
            + 1
            - F.sum("n").over(window.orderBy("ring"))
            + col("n")
        )
        sums = (
            bin_sums.withColumn("part", least(remaining_support / col("n"), lit(1.0)))
            .filter("part > 0")
            .groupBy(*keys)
            .agg(*(expr(f"sum(part * {name}) AS {name}") for name in self._terms()))
        )
        return self._estimates(sums, keys, self.support)

    def _estimates(
        self, sums: DataFrame, keys: Sequence[str], coverage: float
    ) -> DataFrame:
        """Compute estimates from sums over the central ``coverage`` fraction of each pool.

        The whitening matrix ``w`` is the inverse of the covariance's Cholesky factor ``l``.
        """
        consistency_factor = (
            1.0
            if coverage == 1
            else coverage / chi_square_cdf(self.cutoff(coverage), len(self._axes) + 2)
        )

        def build_residual_sql(i: int, j: int) -> str:
            ridge = self.least_spreads[i] ** 2 if i == j else 0.0
            covariance = f"{consistency_factor}D * (s_{i}_{j} / n - s_{i} * s_{j} / n / n) + {ridge}D"
            return covariance + "".join(f" - l_{i}_{k} * l_{j}_{k}" for k in range(j))

        def build_inverse_sql(i: int, j: int) -> str:
            return f"-w_{i}_{i} * ({' + '.join(f'l_{i}_{k} * w_{k}_{j}' for k in range(j, i))})"

        for axis in self._axes:
            sums = sums.selectExpr(
                "*", f"1 / sqrt({build_residual_sql(axis, axis)}) AS w_{axis}_{axis}"
            ).selectExpr(
                "*",
                *(
                    f"({build_residual_sql(i, axis)}) * w_{axis}_{axis} AS l_{i}_{axis}"
                    for i in self._axes[axis + 1 :]
                ),
                *(f"{build_inverse_sql(axis, j)} AS w_{axis}_{j}" for j in range(axis)),
            )
        whitening_rows = (
            f"array({', '.join(f'w_{i}_{j}' for j in range(i + 1))})"
            for i in self._axes
        )
        return sums.selectExpr(
            *keys,
            f"array({', '.join(f's_{i} / n' for i in self._axes)}) AS center",
            f"array({', '.join(whitening_rows)}) AS whitening",
            f"-2 * ({' + '.join(f'ln(w_{i}_{i})' for i in self._axes)}) AS log_det",
        )


def _select_best_estimates(estimates: DataFrame, keys: Sequence[str]) -> DataFrame:
    best = F.min(struct("log_det", "center", "whitening")).alias("best")
    return estimates.groupBy(*keys).agg(best).select(*keys, "best.*")

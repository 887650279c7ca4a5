"""Per-state ridge regression of weekly deaths on lagged weekly cases.

Samples are never collected. Spark aggregates their cross products, reducing each state to one small system of
normal equations regardless of its size. The sums and the solver use exact arithmetic: in floating point, the
penalty would be lost to rounding when added to the squares of large counts.
"""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.execution import pickle_module_by_value
from tallyhouse.functions.dates import week_start
from tallyhouse.functions.numbers import sum_measure
from tallyhouse.model import COUNTY, TYPE_CODES
from tallyhouse.plans.analytics.basis import read_counts

pickle_module_by_value(__name__)


def build_lagged_samples(counts: DataFrame, num_lags: int) -> DataFrame:
    """Return ``deaths`` and lagged cases (``cases_1``, ``cases_2``, ...) per county-week, dropping rows with nulls."""
    county_window = Window.partitionBy(COUNTY).orderBy(F.unix_date("week_start"))
    lagged_cases = [
        F.sum("cases")
        .over(county_window.rangeBetween(-7 * lag, -7 * lag))
        .alias(f"cases_{lag}")
        for lag in range(1, num_lags + 1)
    ]
    totals = [
        sum_measure(code).cast("decimal(19)").alias(name)
        for name, code in TYPE_CODES.items()
    ]
    weekly = counts.groupBy(*COUNTY, week_start().alias("week_start")).agg(*totals)
    return weekly.select("statefips", "deaths", *lagged_cases).dropna()


def _solve_ridge(augmented_matrix: list[list], penalty: float) -> list[float]:
    """Solve the ridge normal equations by Gauss-Jordan elimination in exact fractions.

    The penalty keeps every pivot positive, so no row swaps are needed.
    """
    equations = [list(map(Fraction, row)) for row in augmented_matrix]
    for pivot, equation in enumerate(equations):
        equation[pivot] += Fraction(penalty)
    for pivot in range(len(equations)):
        pivot_row = [term / equations[pivot][pivot] for term in equations[pivot]]
        equations = [
            [term - row[pivot] * pivot_term for term, pivot_term in zip(row, pivot_row)]
            for row in equations
        ]
        equations[pivot] = pivot_row
    return [float(equation[-1]) for equation in equations]


def fit_death_lags(
    counts: DataFrame, num_lags: int = 4, penalty: float = 1.0
) -> DataFrame:
    """Fit a deaths-per-case coefficient for each state and ``lag_weeks``. The model has no intercept."""
    predictors = [f"cases_{lag}" for lag in range(1, num_lags + 1)]

    def build_normal_equation(left: str) -> Column:
        return F.array(
            *(F.sum(F.col(left) * F.col(right)) for right in [*predictors, "deaths"])
        )

    @F.arrow_udf("array<double>")
    def solve(systems: pa.Array) -> pa.Array:
        return pa.array(
            [_solve_ridge(system, penalty) for system in systems.to_pylist()],
            pa.list_(pa.float64()),
        )

    states = build_lagged_samples(counts, num_lags).groupBy("statefips")
    states = states.agg(
        F.array(*map(build_normal_equation, predictors)).alias("equations"),
        F.count("*").alias("sample_count"),
    )
    coefficients = states.select(
        "statefips",
        "sample_count",
        F.posexplode(solve("equations")).alias("at", "coefficient"),
    )
    return coefficients.selectExpr(
        "statefips", "at + 1 AS lag_weeks", "coefficient", "sample_count"
    )


def death_lag_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress weekly deaths on the cases in each of the previous four weeks, per state."""
    return fit_death_lags(read_counts(spark, data_dir))

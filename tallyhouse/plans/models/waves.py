"""Decompose each county's daily cases into a baseline and overlapping Gaussian waves.

Spark computes weekly means to remove day-of-week reporting effects and collects each county's weeks into
one row. Tasks then fit counties in batches: a wave is added at the largest residual, all waves are optimized
jointly, and the Bayesian information criterion (BIC) selects the number of waves.
Waves are added while the BIC improves or the residuals remain autocorrelated.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.execution import pickle_module_by_value, get_shuffle_partitions
from tallyhouse.functions.dates import week_start
from tallyhouse.model import COUNTY
from tallyhouse.plans.analytics.basis import read_counts

pickle_module_by_value(__name__)

# Smallest wave standard deviation, in days, that weekly means can resolve.
MIN_WAVE_WIDTH = 4.0

# Variance added to a wave by averaging over seven days.
_WEEK_VARIANCE = 4.0
# Squared error per week from Poisson noise alone, used as an error floor when scoring fits.
_NOISE = 1 / 28
# A fit converges when its relative improvement is below the tolerance, or rejected steps reach the damping limit.
_TOLERANCE, _MAX_DAMPING = 1e-4, 1e4
# Stop after _PATIENCE waves without improvement, once the lag-1 residual autocorrelation is at most _PATTERN.
_PATIENCE, _PATTERN = 2, 0.3
_COUNTY_BATCH_SIZE = 256


def epidemic_waves(cases: DataFrame) -> DataFrame:
    """Return one row per fitted wave, numbered chronologically. Counties with no waves are omitted.

    ``height`` is the wave's peak daily cases above the county's ``baseline``. ``width_days`` is its full
    width at half maximum, and ``wave_cases`` is the area under its curve. ``explained`` is the fraction of
    the county's weekly variation explained by its waves.
    """

    def fit_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), _COUNTY_BATCH_SIZE):
                yield _fit_counties(batch.iloc[start : start + _COUNTY_BATCH_SIZE])

    weekly_stats = F.struct(
        F.expr("avg(unix_date(reportdate)) AS day"),
        F.expr("avg(greatest(quantity, 0)) AS mean"),
        F.expr("count(*) / 7 AS weight"),
    )
    # An explicit partition count prevents AQE coalescing: these rows are small but expensive to process.
    num_partitions = get_shuffle_partitions(cases.sparkSession)
    wave_schema = "statefips string, countyfips string, wave_no int, top double, peak double, blurred double"
    return (
        cases.groupBy(*COUNTY, week_start())
        .agg(weekly_stats.alias("week"))
        .repartition(num_partitions, *COUNTY)
        .groupBy(COUNTY)
        .agg(F.sort_array(F.collect_list("week")).alias("weeks"))
        .select(*COUNTY, "weeks.day", "weeks.mean", "weeks.weight")
        .where("array_max(mean) > array_min(mean)")
        .mapInPandas(fit_partition, f"{wave_schema}, baseline double, explained double")
        .withColumn("deviation", F.expr(f"sqrt(blurred * blurred - {_WEEK_VARIANCE})"))
        .selectExpr(
            *COUNTY,
            "wave_no",
            "date_from_unix_date(int(rint(peak))) AS peak_date",
            "top * blurred / deviation AS height",
            f"deviation * {math.sqrt(8 * math.log(2))}D AS width_days",
            f"top * blurred * {math.sqrt(2 * math.pi)}D AS wave_cases",
            "baseline",
            "explained",
        )
    )


def fit_epidemic_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each county's daily cases into overlapping waves, each with its peak date, height and width."""
    return epidemic_waves(read_counts(spark, data_dir, "cases"))


class _Weeks(NamedTuple):
    """Weekly series for a batch of counties, stored as padded matrices. Residuals are computed on the
    square-root scale to stabilize the variance of the counts.

    A county's parameters are the log baseline, then each wave's log height, peak day and log standard deviation.
    """

    weeks: np.ndarray
    day: np.ndarray
    mean: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(cls, counties: pd.DataFrame) -> "_Weeks":
        week_counts = counties["day"].map(len).to_numpy()
        observed_mask = np.arange(week_counts.max()) < week_counts[:, None]
        matrices = np.zeros((3, *observed_mask.shape))
        for matrix, name in zip(matrices, ("day", "mean", "weight")):
            matrix[observed_mask] = np.concatenate(counties[name].to_numpy())
        return cls(week_counts, *matrices)

    def only(self, counties: np.ndarray) -> "_Weeks":
        return self._make(matrix[counties] for matrix in self)

    def model(self, params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each week's predicted daily cases and their partial derivatives with respect to the parameters."""
        baseline = np.exp(params[:, :1])
        sigma = np.exp(params[:, 3::3, None])
        z_score = (self.day[:, None] - params[:, 2::3, None]) / sigma
        waves = np.exp(params[:, 1::3, None] - np.minimum(z_score**2 / 2, 50))
        gradients = np.empty((*params.shape, self.day.shape[1]))
        gradients[:, 0], gradients[:, 1::3] = baseline, waves
        gradients[:, 2::3], gradients[:, 3::3] = (
            waves * z_score / sigma,
            waves * z_score**2,
        )
        return baseline + waves.sum(axis=1), gradients

    def residuals(self, predicted: np.ndarray) -> np.ndarray:
        return np.sqrt(self.weight) * (np.sqrt(self.mean) - np.sqrt(predicted))

    def within_bounds(self, params: np.ndarray) -> np.ndarray:
        """Clip peaks to the observed date range, and heights and widths to bounds supported by the data."""
        first_day = self.day[:, :1]
        last_day = np.take_along_axis(self.day, self.weeks[:, None] - 1, axis=1)
        max_log_height = np.log(2 * self.mean.max(axis=1, keepdims=True))
        params[:, :1] = np.clip(params[:, :1], -12, max_log_height)
        params[:, 1::3] = np.clip(params[:, 1::3], -12, max_log_height)
        params[:, 2::3] = np.clip(params[:, 2::3], first_day, last_day)
        params[:, 3::3] = np.clip(
            params[:, 3::3],
            math.log(MIN_WAVE_WIDTH),
            np.log(last_day - first_day + MIN_WAVE_WIDTH),
        )
        return params

    def refine(self, params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run Levenberg-Marquardt until every county converges; return the parameters and predicted cases."""
        damping = np.full(len(params), 0.1)
        identity = np.eye(params.shape[1])
        predicted, gradients = self.model(params)
        active_idx = np.arange(len(params))
        while len(active_idx):
            active_series = self.only(active_idx)
            residuals = active_series.residuals(predicted[active_idx])
            jacobian = (
                gradients[active_idx]
                * np.sqrt(active_series.weight / (4 * predicted[active_idx]))[:, None]
            )
            normal_matrix = jacobian @ jacobian.transpose(0, 2, 1)
            damped_matrix = normal_matrix + identity * (
                damping[active_idx, None, None] * normal_matrix + 1e-9
            )
            step = np.linalg.solve(damped_matrix, jacobian @ residuals[..., None])[
                ..., 0
            ]
            trial_params = active_series.within_bounds(params[active_idx] + step)
            trial_predicted, trial_gradients = active_series.model(trial_params)
            rss = (residuals**2).sum(axis=1)
            improvement = rss - (active_series.residuals(trial_predicted) ** 2).sum(
                axis=1
            )
            accepted = improvement > 0
            for current, trial in (
                (params, trial_params),
                (predicted, trial_predicted),
                (gradients, trial_gradients),
            ):
                current[active_idx[accepted]] = trial[accepted]
            damping[active_idx] = np.maximum(
                damping[active_idx] * np.where(accepted, 0.3, 5), 1e-8
            )
            above_tolerance = improvement > _TOLERANCE * np.maximum(
                rss, _NOISE * active_series.weeks
            )
            active_idx = active_idx[
                np.where(accepted, above_tolerance, damping[active_idx] < _MAX_DAMPING)
            ]
        return params, predicted

    def with_another_wave(
        self, params: np.ndarray, predicted: np.ndarray
    ) -> np.ndarray:
        max_residual_idx = np.where(
            self.weight > 0, self.residuals(predicted), -np.inf
        ).argmax(axis=1)[:, None]
        height = np.take_along_axis(
            self.mean - predicted, max_residual_idx, axis=1
        ).clip(min=1e-3)
        peak = np.take_along_axis(self.day, max_residual_idx, axis=1)
        return np.hstack(
            [
                params,
                np.log(height),
                peak,
                np.full_like(peak, math.log(2 * MIN_WAVE_WIDTH)),
            ]
        )


def _select_best_fits(series: _Weeks) -> list[tuple[np.ndarray, float]]:
    """Return each county's lowest-BIC parameters and the fraction of variation they explain."""
    params, predicted = series.refine(
        np.log(np.average(series.mean, axis=1, weights=series.weight))[:, None]
    )
    baseline_rss = (series.residuals(predicted) ** 2).sum(axis=1) + np.finfo(float).tiny
    active_idx = np.arange(len(params))
    fits = {}
    best_bic = np.full(len(active_idx), np.inf)
    stalled_rounds = np.zeros(len(active_idx), int)
    while len(active_idx):
        residuals = series.residuals(predicted)
        num_params = params.shape[1]
        rss = (residuals**2).sum(axis=1)
        bic = series.weeks * np.log(
            np.maximum(rss / series.weeks, _NOISE)
        ) + num_params * np.log(series.weeks)
        stalled_rounds[active_idx] += 1
        for i in np.flatnonzero(bic < best_bic[active_idx]):
            county = active_idx[i]
            best_bic[county], stalled_rounds[county] = bic[i], 0
            fits[county] = params[i], 1 - rss[i] / baseline_rss[county]
        lag1_product_sum = (residuals[:, 1:] * residuals[:, :-1]).sum(axis=1)
        is_autocorrelated = (lag1_product_sum > _PATTERN * rss) & (
            rss > _NOISE * series.weeks
        )
        is_active = (num_params + 3 < series.weeks) & (
            is_autocorrelated | (stalled_rounds[active_idx] < _PATIENCE)
        )
        active_idx = active_idx[is_active]
        series = series.only(is_active)
        params, predicted = series.refine(
            series.with_another_wave(params[is_active], predicted[is_active])
        )
    return [fits[county] for county in range(len(best_bic))]


def _fit_counties(counties: pd.DataFrame) -> pd.DataFrame:
    rows = []
    fits = _select_best_fits(_Weeks.of(counties))
    for statefips, countyfips, (params, explained) in zip(
        counties["statefips"], counties["countyfips"], fits
    ):
        baseline = math.exp(params[0])
        sorted_waves = sorted(params[1:].reshape(-1, 3), key=lambda wave: wave[1])
        for wave_no, (log_height, peak, log_sigma) in enumerate(sorted_waves, 1):
            wave_params = math.exp(log_height), peak, math.exp(log_sigma)
            rows.append(
                (statefips, countyfips, wave_no, *wave_params, baseline, explained)
            )
    return pd.DataFrame(rows)

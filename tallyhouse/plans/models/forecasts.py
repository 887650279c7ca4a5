"""One-week-ahead forecasts of county case counts and surge probabilities.

Both models are trained on all counties pooled, using the weeks that end before a cutoff, and are tested on the
weeks from the cutoff onward. A week's features are derived from earlier weeks only.
"""

import math
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.execution import prepare_lookup, materialize
from tallyhouse.functions.dates import week_start
from tallyhouse.model import COUNTY
from tallyhouse.plans.analytics.basis import read_counts

FIRST_TEST_WEEK = date(2021, 3, 1)
LAST_TEST_WEEK = date(2021, 4, 19)

# A week is a surge if it has at least this many cases, and at least this multiple of the previous week's cases.
SURGE_CASES, SURGE_FACTOR = 20, 1.5

# Levels use a ln(1 + cases) scale. ``level_0`` is the latest week, scaled up to account for missing days.
_GROWTH_FEATURES = [
    "level_0 - ln(1 + cases)",
    "level_0 - level_1",
    "level_1 - level_2",
    "level_2 - level_3",
    "level_0 - usual_level",
    "(level_0 - level_1) / sqrt(1 + cases)",
    "tilt - usual_tilt",
    "coalesce(state_growth, 0)",
    "coalesce(state_earlier_growth, 0)",
    "coalesce(state_tilt, 0)",
]
_SIZE_FEATURES = [
    "level_0",
    f"least(level_0, {math.log1p(SURGE_CASES / SURGE_FACTOR)}D)",
]


def build_weekly_examples(cases: DataFrame) -> DataFrame:
    """Build features and the ``actual_cases`` target for each county-week whose previous week has a count.

    ``cases`` is the previous week's total. ``tilt`` is that week's intra-week trend (second half versus first),
    which reveals a turning point sooner than weekly totals do.
    """
    county_window = Window.partitionBy(COUNTY).orderBy(F.unix_date("origin"))

    def get_at_week_offset(column: str, offset: int) -> Column:
        return F.sum(column).over(county_window.rangeBetween(7 * offset, 7 * offset))

    weekly = (
        cases.withColumn("quantity", F.greatest("quantity", F.lit(0)))
        .groupBy(*COUNTY, week_start().alias("origin"))
        .agg(
            F.expr("sum(quantity) AS cases"),
            F.expr("ln(1 + 7 * avg(quantity)) AS level_0"),
            F.expr(
                "sum(quantity * (weekday(reportdate) - 3)) / (10 + sum(quantity)) AS tilt"
            ),
        )
    )
    window_columns = {
        "actual_cases": get_at_week_offset("cases", 1),
        "usual_level": F.avg("level_0").over(county_window),
        "usual_tilt": F.avg("tilt").over(county_window),
        # Backward-fill the level of a week with no counts from the nearest later week.
        **{
            f"level_{lag}": F.coalesce(
                *(get_at_week_offset("level_0", offset) for offset in range(-lag, 1))
            )
            for lag in (1, 2, 3)
        },
    }
    weekly = materialize(weekly.withColumns(window_columns))
    state_features = weekly.groupBy("statefips", "origin").agg(
        F.expr(
            "try_divide(sum(level_1 * (level_0 - level_1)), sum(level_1)) AS state_growth"
        ),
        F.expr(
            "try_divide(sum(level_1 * (level_1 - level_2)), sum(level_1)) AS state_earlier_growth"
        ),
        F.expr(
            "try_divide(sum(level_1 * (tilt - usual_tilt)), sum(level_1)) AS state_tilt"
        ),
    )
    examples = weekly.filter("actual_cases IS NOT NULL").join(
        prepare_lookup(state_features, 64), ["statefips", "origin"]
    )
    return examples.withColumn("week_start", F.date_add("origin", 7))


def _backtest(
    examples: DataFrame,
    estimator: Estimator,
    features: list[str],
    first_week: date,
    last_week: date,
) -> DataFrame:
    """Fit a linear model of ``label`` and return the held-out weeks with its ``score``.

    The score is 0 if the training set is empty or its label is constant.
    """
    training = examples.filter(F.date_add("week_start", 7) <= first_week)
    score = F.lit(0.0)
    if training.selectExpr("min(label) < max(label)").first()[0]:
        feature_vector = array_to_vector(F.array(*map(F.expr, features)))
        model = estimator.fit(
            training.select("label", feature_vector.alias("features"))
        )
        terms = [
            weight * F.expr(feature)
            for weight, feature in zip(model.coefficients.toArray().tolist(), features)
        ]
        score = sum(terms, model.intercept)
    return examples.filter(
        F.col("week_start").between(first_week, last_week)
    ).withColumn("score", score)


def backtest_growth_forecast(
    cases: DataFrame,
    first_week: date = FIRST_TEST_WEEK,
    last_week: date = LAST_TEST_WEEK,
) -> DataFrame:
    """Backtest a linear model of weekly growth. Predict no change if the training labels are absent or constant."""
    examples = build_weekly_examples(cases).withColumn(
        "label", F.expr("ln(1 + actual_cases) - ln(1 + cases)")
    )
    estimator = LinearRegression(regParam=1e-3, solver="normal")
    return _backtest(
        examples, estimator, _GROWTH_FEATURES, first_week, last_week
    ).selectExpr(
        *COUNTY,
        "week_start",
        "cases AS previous_cases",
        "actual_cases",
        "greatest((1 + cases) * exp(score) - 1, 0) AS predicted_cases",
    )


def forecast_weekly_cases(
    spark: SparkSession,
    data_dir: str,
    first_week: date = FIRST_TEST_WEEK,
    last_week: date = LAST_TEST_WEEK,
) -> DataFrame:
    """Return each county's one-week-ahead case forecasts alongside the actuals for the held-out weeks."""
    return backtest_growth_forecast(
        read_counts(spark, data_dir, "cases"), first_week, last_week
    )


def backtest_surge_probabilities(
    cases: DataFrame,
    first_week: date = FIRST_TEST_WEEK,
    last_week: date = LAST_TEST_WEEK,
) -> DataFrame:
    """Backtest a logistic model of surges. The probability is 0.5 unless the training set contains both classes."""
    is_surge = F.expr(
        f"actual_cases >= {SURGE_CASES} AND actual_cases >= {SURGE_FACTOR} * cases"
    )
    examples = build_weekly_examples(cases).withColumns(
        {"surged": is_surge, "label": is_surge.cast("double")}
    )
    estimator = LogisticRegression(regParam=1e-3, tol=1e-4)
    scored = _backtest(
        examples, estimator, _GROWTH_FEATURES + _SIZE_FEATURES, first_week, last_week
    )
    return scored.selectExpr(
        *COUNTY, "week_start", "surged", "1 / (1 + exp(-score)) AS surge_chance"
    )


def predict_surges(
    spark: SparkSession,
    data_dir: str,
    first_week: date = FIRST_TEST_WEEK,
    last_week: date = LAST_TEST_WEEK,
) -> DataFrame:
    """Return each county's one-week-ahead surge probability alongside the actual outcome."""
    return backtest_surge_probabilities(
        read_counts(spark, data_dir, "cases"), first_week, last_week
    )

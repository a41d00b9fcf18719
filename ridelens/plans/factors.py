"""What explains driver value, and which groups differ: screens, ANOVA, Tukey and the revenue model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions.calendar import day_part_code
from ridelens.operators.inference import (
    anova_table,
    correlation_screen,
    group_moments,
    level_contrasts,
    pearson,
    tukey_hsd,
)
from ridelens.operators.order import with_position
from ridelens.operators.quantiles import exact_quantiles
from ridelens.operators.regression import Fit, indicators, interaction, moments, ordered_terms, solve
from ridelens.plans.context import RideData
from ridelens.plans.features import complete_features, missing_count

# Features screened against lifetime revenue.
SCREEN_FEATURES = (
    "tenure_days", "num_rides", "requested_at_mean", "accepted_at_mean", "arrived_at_mean", "picked_up_at_mean",
    "dropped_off_at_mean", "prime_time_counts", "num_prime_num_rides", "requested_arrived", "accepted_arrived",
    "requested_dropped_off", "mean_mph",
)
# The wider screen adds normalised, weekend, onboarding and ride-size features.
EXPLORATORY_FEATURES = (
    "tenure_days", "num_rides", "requested_at_mean", "accepted_at_mean", "arrived_at_mean", "picked_up_at_mean",
    "dropped_off_at_mean", "prime_time_counts", "num_prime_num_rides", "requested_arrived_norm",
    "accepted_arrived_norm", "requested_dropped_off_norm", "weekend_ratio", "onboard_month", "onboard_day",
    "total_miles", "mean_miles", "total_minutes", "mean_minutes", "distance_norm", "duration_norm",
)
# Variables of the correlation matrix, in position order.
MATRIX_VARIABLES = ("num_rides", "prime_time_counts", "tenure_days", "day_part_code")

SCREEN_SCHEMA = "feature string, n bigint, r_squared double, p_value double, position int"
ANOVA_SCHEMA = "term string, df bigint, sum_sq double, mean_sq double, f_value double, p_value double"
TUKEY_SCHEMA = "level_hi string, level_lo string, diff double, lwr double, upr double, p_adj double"
COEF_SCHEMA = "term string, estimate double, std_error double, t_value double, p_value double"
MATRIX_SCHEMA = "var1 string, var2 string, pos1 int, pos2 int, r double"


def screen_rows(complete: DataFrame) -> list[tuple]:
    return correlation_screen(complete, "driver_revenue", SCREEN_FEATURES)


def correlation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared Pearson correlation of 13 features with revenue and its two-sided t test."""
    rows = screen_rows(complete_features(RideData(spark, data_dir)))
    return spark.createDataFrame(rows, SCREEN_SCHEMA)


def feature_screen_exploratory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 21-feature screen over revenue drivers with all 22 columns present."""
    lv = RideData(spark, data_dir).lifetime_value.withColumns({
        "onboard_month": F.month("onboard_date"), "onboard_day": F.dayofmonth("onboard_date")})
    cols = ["driver_revenue", *EXPLORATORY_FEATURES]
    staged = lv.select(*[F.col(c).cast("double").alias(c) for c in cols])
    complete = staged.where(missing_count([(c, "double") for c in cols]) == 0)
    return spark.createDataFrame(correlation_screen(complete, "driver_revenue", EXPLORATORY_FEATURES), SCREEN_SCHEMA)


def matrix_rows(complete: DataFrame) -> list[tuple]:
    coded = complete.withColumn("day_part_code", _day_part_code())
    pairs = [(a, b) for i, a in enumerate(MATRIX_VARIABLES) for b in MATRIX_VARIABLES[i:]]
    _, rs = pearson(coded, pairs)
    rows = []
    for i, a in enumerate(MATRIX_VARIABLES):
        for j, b in enumerate(MATRIX_VARIABLES):
            r = rs[(a, b)] if i <= j else rs[(b, a)]
            if r is not None and i == j:
                r = 1.0
            rows.append((a, b, i + 1, j + 1, r))
    return rows


def _day_part_code():
    return day_part_code(F.col("day_part"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 16 ordered pairs of ride count, surge rides, tenure and coded day part, r to two places."""
    rows = matrix_rows(complete_features(RideData(spark, data_dir)))
    df = spark.createDataFrame(rows, MATRIX_SCHEMA)
    return df.withColumn("r", F.bround("r", 2))


def correlation_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper triangle of the correlation matrix, diagonal included, without missing cells."""
    return correlation_matrix(spark, data_dir).where((F.col("pos1") <= F.col("pos2")) & F.col("r").isNotNull())


def _revenue_groups(data: RideData, factor: str) -> list[dict]:
    # The feature table holds revenue and day part of exactly the lifetime-value drivers.
    source = data.frozen_features if factor == "day_part" else data.lifetime_value
    return group_moments(source.select(factor, "driver_revenue"), factor, "driver_revenue")


def one_way_anova_day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """ANOVA of lifetime revenue by day part (revenue drivers with a day part)."""
    groups = _revenue_groups(RideData(spark, data_dir), "day_part")
    return spark.createDataFrame(anova_table(groups, "day_part"), ANOVA_SCHEMA)


def one_way_anova_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """ANOVA of lifetime revenue by mean active month."""
    groups = _revenue_groups(RideData(spark, data_dir), "top_month")
    return spark.createDataFrame(anova_table(groups, "top_month"), ANOVA_SCHEMA)


def group_effects_day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-part contrasts against the alphabetically first part, with the effect size."""
    groups = _revenue_groups(RideData(spark, data_dir), "day_part")
    schema = COEF_SCHEMA + ", r_squared double, adj_r_squared double"
    return spark.createDataFrame(level_contrasts(groups, "day_part"), schema)


def tukey_hsd_day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey 95% family-wise comparisons of mean revenue between day parts."""
    groups = _revenue_groups(RideData(spark, data_dir), "day_part")
    return spark.createDataFrame(tukey_hsd(groups), TUKEY_SCHEMA)


def tukey_hsd_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey 95% family-wise comparisons of mean revenue between mean active months."""
    groups = _revenue_groups(RideData(spark, data_dir), "top_month")
    return spark.createDataFrame(tukey_hsd(groups), TUKEY_SCHEMA)


def revenue_model_terms(complete: DataFrame) -> list:
    levels = sorted(r[0] for r in complete.select("day_part").distinct().collect() if r[0] is not None)
    return ordered_terms([*indicators("day_part", levels),
                          *interaction("tenure_days", "prime_time_counts", "num_rides")])


def fit_revenue_model(data: RideData) -> tuple[Fit, list, DataFrame]:
    complete = complete_features(data)
    terms = revenue_model_terms(complete)
    m, _ = moments(complete, "driver_revenue", terms)
    fit, _ = solve(m, [t.name for t in terms])
    return fit, terms, complete


def revenue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of revenue on day part and the three-way interaction of tenure, surge rides and rides."""
    fit, _, _ = fit_revenue_model(RideData(spark, data_dir))
    return spark.createDataFrame(fit.coefficient_rows(), COEF_SCHEMA)


def model_fit_row(fit: Fit, residual_quartiles: dict | None) -> tuple:
    rq = residual_quartiles or {}
    return (fit.n, fit.p, rq.get("min"), rq.get("q0"), rq.get("q1"), rq.get("q2"), rq.get("max"),
            fit.sigma, fit.r_squared, fit.adj_r_squared, fit.f_value, fit.f_p_value)


def revenue_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit statistics and residual quartiles of the revenue model."""
    fit, terms, complete = fit_revenue_model(RideData(spark, data_dir))
    resid = complete.select((F.col("driver_revenue") - fit.prediction(terms)).alias("residual"))
    q = exact_quantiles(resid, "residual", (0.25, 0.5, 0.75))
    schema = ("n bigint, p int, residual_min double, residual_q1 double, residual_median double, "
              "residual_q3 double, residual_max double, sigma double, r_squared double, adj_r_squared double, "
              "f_value double, f_p_value double")
    return spark.createDataFrame([model_fit_row(fit, q[0] if q else None)], schema)


def predicted_revenue(data: RideData) -> DataFrame:
    """Actual and predicted revenue of every feature-table driver, numbered by actual revenue."""
    fit, terms, _ = fit_revenue_model(data)
    scored = data.frozen_features.select("driver_id", "driver_revenue", fit.prediction(terms).alias("pred"))
    scored = scored.withColumn("residual", F.col("driver_revenue") - F.col("pred"))
    return with_position(scored, [F.col("driver_revenue").asc_nulls_last(), F.col("driver_id").asc()], "position")


def revenue_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted revenue of every feature-table driver, numbered by actual revenue."""
    return predicted_revenue(RideData(spark, data_dir))

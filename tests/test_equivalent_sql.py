"""Each query agrees with its plain SQL restatement run in DuckDB, on regular and odd tables."""

import pytest

from ridelens.plans import equivalent_sql as sql
from ridelens.plans import careers, features, quality, segments, value
from tests.helpers import assert_same_rows

CASES = [
    ("ride_units", value.ride_units, sql.RIDE_UNITS_SQL),
    ("ride_fare", value.ride_fare, sql.RIDE_FARE_SQL),
    ("fare_clamp", value.fare_clamp, sql.FARE_CLAMP_SQL),
    ("driver_lifetime_value", value.driver_lifetime_value, sql.DRIVER_LIFETIME_VALUE_SQL),
    ("driver_revenue_as_reference", value.driver_revenue_as_reference, sql.DRIVER_REVENUE_AS_REFERENCE_SQL),
    ("ride_count", value.ride_count, sql.RIDE_COUNT_SQL),
    ("revenue_summary", value.revenue_summary, sql.REVENUE_SUMMARY_SQL),
    ("revenue_summary_as_reference", value.revenue_summary_as_reference, sql.REVENUE_SUMMARY_AS_REFERENCE_SQL),
    ("fare_summary", value.fare_summary, sql.FARE_SUMMARY_SQL),
    ("revenue_concentration", value.revenue_concentration, sql.REVENUE_CONCENTRATION_SQL),
    ("driver_tenure", features.driver_tenure, sql.DRIVER_TENURE_SQL),
    ("event_time_profile", features.event_time_profile, sql.EVENT_TIME_PROFILE_SQL),
    ("stage_lapses", features.stage_lapses, sql.STAGE_LAPSES_SQL),
    ("mean_active_month", features.mean_active_month, sql.MEAN_ACTIVE_MONTH_SQL),
    ("driver_day_part", features.driver_day_part, sql.DRIVER_DAY_PART_SQL),
    ("weekend_ratio", features.weekend_ratio, sql.WEEKEND_RATIO_SQL),
    ("rides_by_day_part", features.rides_by_day_part, sql.RIDES_BY_DAY_PART_SQL),
    ("onboarding_parts", features.onboarding_parts, sql.ONBOARDING_PARTS_SQL),
    ("ride_stats", features.ride_stats, sql.RIDE_STATS_SQL),
    ("mean_speed", features.mean_speed, sql.MEAN_SPEED_SQL),
    ("surge_ride_count", features.surge_ride_count, sql.SURGE_RIDE_COUNT_SQL),
    ("surge_share", features.surge_share, sql.SURGE_SHARE_SQL),
    ("weekly_revenue", features.weekly_revenue, sql.WEEKLY_REVENUE_SQL),
    ("weekly_revenue_as_reference", features.weekly_revenue_as_reference, sql.WEEKLY_REVENUE_AS_REFERENCE_SQL),
    ("rides_per_week", features.rides_per_week, sql.RIDES_PER_WEEK_SQL),
    ("trip_totals", features.trip_totals, sql.TRIP_TOTALS_SQL),
    ("ride_stage_timeline", features.ride_stage_timeline, sql.RIDE_STAGE_TIMELINE_SQL),
    ("ride_count_bands", segments.ride_count_bands, sql.RIDE_COUNT_BANDS_SQL),
    ("tenure_bands", segments.tenure_bands, sql.TENURE_BANDS_SQL),
    ("onboarding_cohorts", segments.onboarding_cohorts, sql.ONBOARDING_COHORTS_SQL),
    ("orphan_records", quality.orphan_records, sql.ORPHAN_RECORDS_SQL),
    ("column_profile", quality.column_profile, sql.COLUMN_PROFILE_SQL),
    ("driver_features", features.driver_features, sql.DRIVER_FEATURE_TABLE_SQL),
    ("complete_driver_features", features.complete_driver_features, sql.COMPLETE_DRIVER_FEATURES_SQL),
    ("day_part_driver_counts", segments.day_part_driver_counts, sql.DAY_PART_DRIVER_COUNTS_SQL),
    ("normalized_ride_stats", features.normalized_ride_stats, sql.NORMALIZED_RIDE_STATS_SQL),
    ("normalized_stage_lapses", features.normalized_stage_lapses, sql.NORMALIZED_STAGE_LAPSES_SQL),
    ("band_summary", segments.band_summary, sql.BAND_SUMMARY_SQL),
    ("onboard_last_ride_dates", segments.onboard_last_ride_dates, sql.ONBOARD_LAST_RIDE_DATES_SQL),
    ("revenue_histogram", value.revenue_histogram, sql.REVENUE_HISTOGRAM_SQL),
    ("tenure_date_histograms", segments.tenure_date_histograms, sql.TENURE_DATE_HISTOGRAMS_SQL),
    ("revenue_box_stats_day_part", segments.revenue_box_stats_day_part, sql.REVENUE_BOX_STATS_DAY_PART_SQL),
    ("revenue_box_stats_month", segments.revenue_box_stats_month, sql.REVENUE_BOX_STATS_MONTH_SQL),
    ("fare_clamp_by_driver", value.fare_clamp_by_driver, sql.FARE_CLAMP_BY_DRIVER_SQL),
    ("stage_lapse_distribution", features.stage_lapse_distribution, sql.STAGE_LAPSE_DISTRIBUTION_SQL),
    ("driver_churn_flags", segments.driver_churn_flags, sql.DRIVER_CHURN_FLAGS_SQL),
    ("top_account_share_by_week", value.top_account_share_by_week, sql.TOP_ACCOUNT_SHARE_BY_WEEK_SQL),
    ("driver_shifts_job", careers.driver_shifts_job, sql.DRIVER_SHIFTS_SQL),
    ("driver_survival_job", careers.driver_survival_job, sql.DRIVER_SURVIVAL_SQL),
    ("cohort_value_job", careers.cohort_value_job, sql.COHORT_VALUE_SQL),
    ("stage_lapse_outliers", features.stage_lapse_outliers, sql.STAGE_LAPSE_OUTLIERS_SQL),
]


@pytest.mark.parametrize("name,query,statement", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_query_matches_sql(request, spark, tables, name, query, statement):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(query(spark, data_dir), data_dir, statement) >= 0

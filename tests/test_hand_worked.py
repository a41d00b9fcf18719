"""Hand-worked rides whose answers were derived by hand from the definitions."""

import pytest

from ridelens.plans import factors, features, segments, value
from tests.tables import hand_worked


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return hand_worked(spark, str(tmp_path_factory.mktemp("hand")))


def by_driver(df, column):
    return {r["driver_id"]: r[column] for r in df.collect()}


def test_lifetime_value_counts_each_ride_once(spark, tables):
    lv = value.driver_lifetime_value(spark, tables)
    revenue = by_driver(lv, "driver_revenue")
    assert set(revenue) == {"A", "B", "D"}
    assert revenue["A"] == pytest.approx(53.249285, abs=1e-6)
    assert revenue["B"] == pytest.approx(400.0)
    assert revenue["D"] == pytest.approx(5.0)
    assert by_driver(lv, "num_rides") == {"A": 3, "B": 1, "D": 1}


def test_revenue_weighted_by_event_rows(spark, tables):
    ref = by_driver(value.driver_revenue_as_reference(spark, tables), "driver_revenue")
    assert ref["A"] == pytest.approx(266.246427, abs=1e-5)
    assert ref["B"] == pytest.approx(2000.0)
    assert ref["D"] == pytest.approx(5.0)


def test_concentration_ranks_share_ties(spark, tables):
    rows = {r["driver_id"]: r for r in value.revenue_concentration(spark, tables).collect()}
    assert rows["A"]["rank"] == 1.0 and rows["B"]["rank"] == 2.5 and rows["D"]["rank"] == 2.5
    assert [rows[d]["position"] for d in ("A", "B", "D")] == [1, 2, 3]
    assert rows["D"]["cdf"] == pytest.approx(1.0)
    assert rows["A"]["cdf"] == pytest.approx(53.249285 / 458.249285, rel=1e-7)


def test_tenure_and_missing_times(spark, tables):
    tenure = by_driver(features.driver_tenure(spark, tables), "tenure_days")
    assert tenure == {"A": 36, "B": None, "C": None, "D": None}


def test_true_elapsed_lapses(spark, tables):
    lapses = {r["driver_id"]: r for r in features.stage_lapses(spark, tables).collect()}
    assert set(lapses) == {"A", "B"}
    assert lapses["A"]["requested_arrived"] == pytest.approx(300.0)
    assert lapses["A"]["accepted_arrived"] == pytest.approx(290.0)
    assert lapses["B"]["requested_arrived"] is None
    assert lapses["B"]["requested_dropped_off"] == pytest.approx(7530.0)


def test_weekend_by_weekday(spark, tables):
    rows = {r["driver_id"]: r for r in features.weekend_ratio(spark, tables).collect()}
    assert (rows["A"]["weekend_rides"], rows["A"]["weekday_rides"]) == (1, 2)
    assert rows["A"]["weekend_ratio"] == pytest.approx(0.5)
    # 2021-03-13 is a Saturday: no weekday ride, so no ratio.
    assert (rows["B"]["weekend_rides"], rows["B"]["weekday_rides"], rows["B"]["weekend_ratio"]) == (1, 0, None)


def test_surge_share_counts_zero(spark, tables):
    share = by_driver(features.surge_share(spark, tables), "num_prime_num_rides")
    assert share["A"] == pytest.approx(1 / 3) and share["B"] == 0.0 and share["D"] == 0.0


def test_weekly_revenue_plain_and_weighted(spark, tables):
    plain = by_driver(features.weekly_revenue(spark, tables), "weekly_driver_revenue")
    weighted = by_driver(features.weekly_revenue_as_reference(spark, tables), "weekly_driver_revenue")
    assert plain["A"] == pytest.approx(26.624643, abs=1e-6) and plain["B"] == pytest.approx(400.0)
    assert plain["D"] is None
    assert weighted["A"] == pytest.approx(33.832857, abs=1e-6)


def test_day_part_from_mean_hour(spark, tables):
    parts = by_driver(features.driver_day_part(spark, tables), "day_part")
    assert parts == {"A": "afternoon", "B": "night"}


def test_bands_keep_unknown_tenure_apart(spark, tables):
    bands = by_driver(segments.tenure_bands(spark, tables), "tenure_band")
    assert bands == {"A": "20 - 40", "B": None, "D": None}


def test_fare_limits(spark, tables):
    rows = {r["ride_id"]: r for r in value.fare_clamp(spark, tables).collect()}
    assert rows["a3"]["clamped"] == "floor" and rows["a3"]["price_per_trip_adj"] == 5.0
    assert rows["b1"]["clamped"] == "cap" and rows["b1"]["price_per_trip"] == pytest.approx(458.897188, abs=1e-6)
    assert rows["a1"]["price_per_trip"] == pytest.approx(19.649714, abs=1e-6)


def test_feature_table_rows_and_completeness(spark, tables):
    comp = {r["driver_id"]: (r["complete"], r["n_missing"]) for r in features.complete_driver_features(spark, tables).collect()}
    assert set(comp) == {"A", "B", "D"}
    assert comp["A"] == (True, 0)
    assert not comp["D"][0]


def test_orphans_and_quality(spark, tables):
    from ridelens.plans import quality
    orphans = {(r["kind"], r["ride_id"]) for r in quality.orphan_records(spark, tables).collect()}
    assert orphans == {("ride", "z1")}
    checks = {r["ride_id"]: r for r in quality.ride_event_checks(spark, tables).collect()}
    assert checks["d1"]["missing_stages"] == sorted(["requested_at", "accepted_at", "arrived_at", "picked_up_at",
                                                      "dropped_off_at"])
    assert checks["a1"]["n_rows"] == 7 and checks["a1"]["n_distinct"] == 5 and checks["a1"]["in_order"]
    assert checks["b1"]["n_unreadable"] == 1 and not checks["b1"]["in_order"]


def test_anova_on_two_groups(spark, tables):
    rows = {r["term"]: r for r in factors.one_way_anova_day_part(spark, tables).collect()}
    # Groups: afternoon {53.249285}, night {400}: all variation is between groups.
    assert rows["day_part"]["df"] == 1 and rows["residuals"]["df"] == 0
    assert rows["day_part"]["f_value"] is None


def test_variants_as_originally_computed(spark, tables):
    lapses = {r["driver_id"]: r for r in features.stage_lapses(spark, tables, as_reference=True).collect()}
    # a2 crosses midnight, so the difference of mean clock times loses a day over three rides.
    assert lapses["A"]["requested_arrived"] == pytest.approx(300.0 - 86400.0 / 3)
    weekend = {r["driver_id"]: r for r in features.weekend_ratio(spark, tables, as_reference=True).collect()}
    # Accepted on the 6th (a1), the 8th (a2) and the 6th (a3).
    assert (weekend["A"]["weekend_rides"], weekend["A"]["weekday_rides"]) == (2, 1)
    assert weekend["A"]["weekend_ratio"] == pytest.approx(2.0)
    surge = by_driver(features.surge_ride_count(spark, tables, as_reference=True), "prime_time_counts")
    assert surge == {"A": 1, "B": None, "D": None}
    bands = by_driver(segments.tenure_bands(spark, tables, as_reference=True), "tenure_band")
    assert bands == {"A": "20 - 40", "B": "80+", "D": "80+"}


def test_clock_offset_moves_stage_times(spark, tables):
    plain = {r["driver_id"]: r for r in features.event_time_profile(spark, tables).collect()}
    assert plain["A"]["accepted_at_total"] == pytest.approx(28810 + 86290 + 43210)
    shifted = {r["driver_id"]: r for r in features.event_time_profile(spark, tables, clock_offset_seconds=4 * 3600).collect()}
    # 08:00:10, 23:58:10 and 12:00:10 move to 12:00:10, 03:58:10 (next day) and 16:00:10.
    assert shifted["A"]["accepted_at_total"] == pytest.approx(43210 + 14290 + 57610)
    assert shifted["A"]["accepted_at_mean"] == pytest.approx((43210 + 14290 + 57610) / 3)


def test_concentration_as_originally_counted_per_event_row(spark, tables):
    rows = {r["driver_id"]: r for r in value.revenue_concentration(spark, tables, as_reference=True).collect()}
    # Distinct event rows: 15 for A's three rides, 5 for b1, none for d1 (counted once).
    assert {d: rows[d]["num_rides"] for d in rows} == {"A": 15, "B": 5, "D": 1}
    assert [rows[d]["position"] for d in ("A", "B", "D")] == [1, 2, 3]
    assert [rows[d]["rank"] for d in ("A", "B", "D")] == [1.0, 2.0, 3.0]
    total = 266.246427 + 2000.0 + 5.0
    assert rows["A"]["cdf"] == pytest.approx(266.246427 / total, rel=1e-6)
    assert rows["B"]["cdf"] == pytest.approx(2266.246427 / total, rel=1e-6)
    assert rows["D"]["cdf"] == pytest.approx(1.0)


def test_ride_stats_as_originally_counted_per_event_row(spark, tables):
    plain = {r["driver_id"]: r for r in features.ride_stats(spark, tables).collect()}
    ref = {r["driver_id"]: r for r in features.ride_stats(spark, tables, as_reference=True).collect()}
    assert set(ref) == set(plain) == {"A", "B", "D"}
    # Every ride of A has five event rows: totals are five-fold, means unchanged.
    assert ref["A"]["total_miles"] == pytest.approx(5 * (2 * 16093 + 200) / 1609.34)
    assert ref["A"]["mean_miles"] == pytest.approx(plain["A"]["mean_miles"])
    assert ref["B"]["total_minutes"] == pytest.approx(5 * 7200 / 60)
    # d1 has no events and counts once.
    assert ref["D"]["total_miles"] == pytest.approx(200 / 1609.34)
    assert ref["D"]["mean_minutes"] == pytest.approx(1.0)


def test_churn_flags_from_last_readable_ride_time(spark, tables):
    import datetime
    rows = {r["driver_id"]: r for r in segments.driver_churn_flags(spark, tables).collect()}
    assert set(rows) == {"A", "B", "C", "D"}
    # A's last ride is 2021-04-06 (the latest of all rides); b1 ends on 2021-03-13 despite its unreadable arrival.
    assert rows["A"]["period_end"] == datetime.date(2021, 4, 6)
    assert (rows["A"]["days_inactive"], rows["A"]["churned"]) == (0, False)
    assert (rows["B"]["last_ride_date"], rows["B"]["days_inactive"], rows["B"]["churned"]) == (
        datetime.date(2021, 3, 13), 24, True)
    assert rows["C"]["churned"] is None and rows["D"]["last_ride_date"] is None
    relaxed = {r["driver_id"]: r["churned"] for r in segments.driver_churn_flags(spark, tables, gap_days=30).collect()}
    assert relaxed["B"] is False
    later = {r["driver_id"]: r["days_inactive"] for r in
             segments.driver_churn_flags(spark, tables, period_end="2021-04-16").collect()}
    assert (later["A"], later["B"]) == (10, 34)

"""Small hand-built ride tables written as Parquet for tests."""

from __future__ import annotations

import datetime

from ridelens.sources.tables import RAW_SCHEMAS

# Seconds after the request at which the later stages happen in the hand-built rides.
STAGE_OFFSETS = {"requested_at": 0, "accepted_at": 10, "arrived_at": 300, "picked_up_at": 330}


def events_for(ride_id: str, requested: str, duration: float, missing_time: tuple[str, ...] = ()) -> list[tuple]:
    t0 = datetime.datetime.strptime(requested, "%Y-%m-%d %H:%M:%S")
    offsets = dict(STAGE_OFFSETS, dropped_off_at=330 + duration)
    rows = []
    for stage, secs in offsets.items():
        text = None if stage in missing_time else (t0 + datetime.timedelta(seconds=secs)).strftime("%Y-%m-%d %H:%M:%S")
        rows.append((ride_id, stage, text))
    return rows


def write_tables(spark, folder: str, drivers: list[tuple], rides: list[tuple], events: list[tuple]) -> str:
    for name, rows in (("drivers", drivers), ("rides", rides), ("ride_events", events)):
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def hand_worked(spark, folder: str) -> str:
    """Four roster drivers (C without rides), one unknown driver, and rides covering the edge cases.

    a1 is on a Saturday and the 6th, a2 has surge and crosses midnight, a3 is
    priced below the minimum, b1 above the maximum with an unreadable arrival
    time, d1 has no events and z1 belongs to a driver missing from the roster.
    """
    drivers = [("A", "2021-03-01 00:00:00"), ("B", "2021-03-03"), ("C", "2021-03-05 00:00:00"),
               ("D", "2021-03-05 00:00:00"), ("B", "2021-03-03")]
    rides = [("A", "a1", 16093.0, 1200.0, 0.0), ("A", "a2", 16093.0, 1200.0, 50.0), ("A", "a3", 200.0, 60.0, 0.0),
             ("B", "b1", 600000.0, 7200.0, 0.0), ("D", "d1", 200.0, 60.0, 0.0), ("Z", "z1", 200.0, 60.0, 0.0),
             ("A", "a1", 16093.0, 1200.0, 0.0)]
    events = (events_for("a1", "2021-03-06 08:00:00", 1200) + events_for("a2", "2021-03-08 23:58:00", 1200)
              + events_for("a3", "2021-04-06 12:00:00", 60) + events_for("b1", "2021-03-13 05:00:00", 7200, ("arrived_at",))
              + events_for("a1", "2021-03-06 08:00:00", 1200)[:2])
    return write_tables(spark, folder, drivers, rides, events)

"""Plan shape: one scan per table, no Python in the hot path, no single-partition exchange."""

from ridelens.plans import value
from ridelens.plans.context import RideData
from ridelens.session import latest_run


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_table_reads_each_table_once(spark, sf001):
    plan = physical(RideData(spark, sf001).features)
    assert plan.count("FileScan parquet") == 3
    for banned in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "SortAggregate", "SinglePartition"):
        assert banned not in plan, banned


def test_scans_read_only_needed_columns(spark, sf001):
    plan = physical(value.ride_units(spark, sf001))
    assert "ride_events" not in plan
    plan = physical(RideData(spark, sf001).tenure)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "ride_distance" in line]
    assert not scan or "ride_prime_time" not in scan[0]


def test_concentration_avoids_single_partition_windows(spark, sf001):
    plan = physical(value.revenue_concentration(spark, sf001))
    assert "SinglePartition" not in plan


def test_ride_only_queries_skip_the_event_log(spark, sf001):
    from ridelens.plans import features
    for query in (value.driver_lifetime_value, value.ride_count, features.ride_stats, features.normalized_ride_stats,
                  features.mean_speed, features.surge_ride_count, features.surge_share, features.trip_totals):
        plan = physical(query(spark, sf001))
        assert "ride_events" not in plan, query.__name__
        assert "rides.parquet" in plan, query.__name__


def test_ride_table_is_shuffled_once_for_dedupe_and_join(spark, sf001):
    plan = physical(RideData(spark, sf001).grain)
    ride_exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(ride_id" in line]
    assert ride_exchanges and all("driver_id" not in line for line in ride_exchanges)


def test_shuffle_partitions_grow_with_input_and_never_shrink(spark, sf001):
    from ridelens.session import input_bytes, size_shuffle_partitions
    paths = [f"{sf001}/{t}.parquet" for t in ("drivers", "rides", "ride_events")]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        total = input_bytes(spark, paths)
        assert total > 0
        assert size_shuffle_partitions(spark, paths) == int(before)
        raised = size_shuffle_partitions(spark, paths, bytes_per_partition=max(1, total // 100))
        assert raised >= 100 and spark.conf.get("spark.sql.shuffle.partitions") == str(raised)
        assert size_shuffle_partitions(spark, paths) == raised
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_multi_pass_queries_read_their_checkpoint_not_the_files(spark, sf001):
    from ridelens.plans import features
    for query in (value.top_account_share_by_week, features.stage_lapse_outliers):
        assert "FileScan parquet" not in physical(query(spark, sf001)), query.__name__


def test_bucketed_rides_join_their_events_without_a_shuffle(spark, sf001, workdir):
    from ridelens.sources import bucketed, ingest
    ingest.ingest_ride_tables(spark, sf001, workdir)
    run = latest_run(spark, sf001, workdir, "ingest")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        for first_session in (True, False):
            if not first_session:
                # A session that has not seen the tables registers them again.
                for name in ("rides", "ride_events"):
                    spark.sql(f"DROP TABLE {bucketed._table_name(f'{run}/clean/{name}')}")
            clean = ingest.read_clean(spark, run)
            data = RideData.from_frames(spark, *[clean[n] for n in ("drivers", "rides", "ride_events")], by_ride=True)
            plan = physical(data.grain)
            assert "SortMergeJoin" in plan and "Exchange" not in plan
            assert data.grain.count() == RideData(spark, sf001).grain.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

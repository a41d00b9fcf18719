"""Ingest: typed, deduplicated tables from raw Parquet or CSV exports, with orphans set aside."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions.parsing import is_unreadable, parse_event_time, parse_onboard_date
from ridelens.session import run_folder
from ridelens.sources.bucketed import KEY, read_bucketed, write_bucketed
from ridelens.sources.tables import RAW_SCHEMAS, read_table, text_schema

CLEAN_TABLES = ("drivers", "rides", "ride_events")


def clean_tables(raw: dict[str, DataFrame], buckets: int) -> dict[str, DataFrame]:
    """Identical repeats removed and date and time text parsed (unreadable text becomes null).

    Rides and events come in ``buckets`` partitions by ride: one shuffle serves
    the removal of repeats and the bucketed files.
    """
    drivers = raw["drivers"].distinct().withColumn("onboard_date", parse_onboard_date(F.col("driver_onboard_date")))
    rides = raw["rides"].repartition(buckets, KEY).distinct()
    events = raw["ride_events"].repartition(buckets, KEY).distinct().withColumn("event_time", parse_event_time(F.col("timestamp")))
    return {"drivers": drivers, "rides": rides, "ride_events": events}


def quarantine(clean: dict[str, DataFrame]) -> DataFrame:
    """Rides whose driver is not in the roster and events whose ride is not in the ride table."""
    rides, drivers, events = clean["rides"], clean["drivers"], clean["ride_events"]
    orphan_rides = rides.join(drivers.select("driver_id"), "driver_id", "left_anti").select(
        F.lit("ride").alias("kind"), "ride_id", "driver_id", F.lit(None).cast("string").alias("event"),
        F.lit(None).cast("string").alias("timestamp"))
    orphan_events = events.join(rides.select("ride_id"), "ride_id", "left_anti").select(
        F.lit("event").alias("kind"), "ride_id", F.lit(None).cast("string").alias("driver_id"), "event", "timestamp")
    return orphan_rides.unionByName(orphan_events)


def write_clean(spark: SparkSession, raw: dict[str, DataFrame], output_dir: str) -> dict[str, DataFrame]:
    """Write the clean tables and the quarantine table; rides and events are stored in buckets by ride."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    clean = clean_tables(raw, buckets)
    drivers_path = f"{output_dir}/clean/drivers"
    clean["drivers"].write.mode("overwrite").parquet(drivers_path)
    written = {"drivers": spark.read.parquet(drivers_path)}
    for name in ("rides", "ride_events"):
        written[name] = write_bucketed(clean[name], f"{output_dir}/clean/{name}", buckets)
    quarantine(written).write.mode("overwrite").parquet(f"{output_dir}/clean/quarantine")
    return written


def read_clean(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    """The written clean tables, with only the raw columns (as the analysis reads them)."""
    tables = {"drivers": spark.read.parquet(f"{output_dir}/clean/drivers")}
    tables |= {name: read_bucketed(spark, f"{output_dir}/clean/{name}") for name in ("rides", "ride_events")}
    return {name: table.select(*RAW_SCHEMAS[name].fieldNames()) for name, table in tables.items()}


def ingest_summary(spark: SparkSession, raw: dict[str, DataFrame], output_dir: str) -> DataFrame:
    """Rows read, distinct rows, unreadable date/time values and orphans per table."""
    written = write_clean(spark, raw, output_dir)
    q = spark.read.parquet(f"{output_dir}/clean/quarantine").groupBy("kind").count().collect()
    orphans = {r["kind"]: r["count"] for r in q}
    unreadable = {
        "drivers": written["drivers"].where(is_unreadable(F.col("driver_onboard_date"), F.col("onboard_date"))).count(),
        "rides": 0,
        "ride_events": written["ride_events"].where(is_unreadable(F.col("timestamp"), F.col("event_time"))).count(),
    }
    rows = [(n, raw[n].count(), written[n].count(), unreadable[n],
             {"drivers": 0, "rides": orphans.get("ride", 0), "ride_events": orphans.get("event", 0)}[n])
            for n in CLEAN_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_distinct bigint, "
                                       "unreadable_values bigint, orphan_rows bigint")


def ingest_ride_tables(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Read the raw Parquet tables with declared schemas and write clean typed tables and a quarantine."""
    raw = {n: read_table(spark, data_dir, n) for n in CLEAN_TABLES}
    with run_folder(spark, data_dir, output_dir, "ingest") as out:
        return ingest_summary(spark, raw, out)


def read_csv_exports(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """Read CSV exports (header row, NA for null, text quoted where needed) with declared text schemas."""
    return {name: (spark.read.schema(text_schema(name)).option("header", True).option("nullValue", "NA")
                   .option("emptyValue", "").option("mode", "PERMISSIVE").csv(path))
            for name, path in paths.items()}


def typed(name: str, text: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cast text columns to the declared types; also return a per-row count of unparseable numbers."""
    schema = RAW_SCHEMAS[name]
    cols, bad = [], []
    for f in schema.fields:
        if f.dataType.typeName() == "double":
            value = F.col(f.name).try_cast("double")
            cols.append(value.alias(f.name))
            bad.append((F.col(f.name).isNotNull() & value.isNull()).cast("long"))
        else:
            cols.append(F.col(f.name))
    bad_expr = sum(bad) if bad else F.lit(0).cast("long")
    with_bad = text.select(*cols, bad_expr.alias("_bad_numbers"))
    return with_bad.drop("_bad_numbers"), with_bad


def row_fingerprint(columns: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes ``_h1`` and ``_h2`` that are both equal for equal rows only, nulls included.

    Rows are compared by these 16 bytes instead of their full text.  Among a billion
    rows on each side, the chance that any two different ones agree is below 1e-20.
    """
    # A null leaves a hash as it is, so each column's null mark is hashed as well.
    values = [part for c in columns for part in (F.col(c), F.col(c).isNull())]
    return [F.xxhash64(F.lit(seed), *values).alias(name) for seed, name in ((1, "_h1"), (2, "_h2"))]


def csv_ingest(spark: SparkSession, paths: dict[str, str], originals: dict[str, DataFrame] | None,
               output_dir: str) -> DataFrame:
    """Load CSV exports into typed tables, write them, and compare them with the original tables."""
    texts = read_csv_exports(spark, paths)
    rows = []
    for name, text in texts.items():
        table, with_bad = typed(name, text)
        target = f"{output_dir}/csv_typed/{name}"
        with_bad.write.mode("overwrite").parquet(target)
        written = spark.read.parquet(target)
        n, bad = written.agg(F.count(F.lit(1)), F.coalesce(F.sum("_bad_numbers"), F.lit(0))).first()
        matching = None
        if originals is not None:
            columns = originals[name].columns
            matching = (written.select(*row_fingerprint(columns))
                        .join(originals[name].select(*row_fingerprint(columns)), ["_h1", "_h2"], "left_semi").count())
        rows.append((name, n, int(bad), matching))
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, bad_numbers bigint, rows_matching bigint")


_QUOTED = r'"(?:[^"\\]++|\\.|"")*+"'


def read_records(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read a CSV export record by record, damaged ones included.

    Whole records have their fields as text.  A record with another number of
    fields than the table keeps its text as it is in ``record``; ``n_fields`` tells
    how many it has (commas and line breaks inside quotes separate nothing).  A line
    that breaks in two gives two damaged records and leaves its neighbours alone.
    Empty lines are no records.  Each file is read by one task, since only reading
    from its start tells which line breaks are quoted; exports come as many files.
    """
    schema = text_schema(name).add("record", "string")
    rows = (spark.read.schema(schema).option("header", True).option("nullValue", "NA").option("emptyValue", "")
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "record").option("multiLine", True).csv(path))
    commas = F.length(F.regexp_replace(F.regexp_replace("record", _QUOTED, ""), "[^,]", ""))
    return (rows.withColumn("record", F.regexp_replace("record", r"[\r\n]+\z", ""))
            .withColumn("n_fields", F.coalesce(commas + 1, F.lit(len(RAW_SCHEMAS[name])))))


def damaged_csv_ingest(spark: SparkSession, name: str, path: str, output_dir: str) -> DataFrame:
    """Load the whole records of an export into a typed table and set the damaged ones aside.

    One pass writes both: the typed table to ``loaded/whole=true`` and the damaged
    records, with their text and number of fields, to ``loaded/whole=false``.
    Returns the number of records and of loaded ones per number of fields.
    """
    records = read_records(spark, name, path)
    columns = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS[name]]
    (records.select(*columns, "record", "n_fields", F.col("record").isNull().alias("whole"))
     .write.mode("overwrite").partitionBy("whole").parquet(f"{output_dir}/loaded"))
    return (spark.read.parquet(f"{output_dir}/loaded").groupBy("n_fields")
            .agg(F.count(F.lit(1)).alias("n_records"), F.count_if("whole").alias("n_loaded")))

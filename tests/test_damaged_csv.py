"""CSV exports with short, long and broken records.  The records are damaged on purpose for the tests."""

import os

from ridelens.sources.ingest import csv_ingest, damaged_csv_ingest, row_fingerprint

GOOD = [("a", "r1", 1.5, 60.0, 0.0), ("b", "r,2", None, 61.0, 25.0), ("c", "r\n3", 2.0, None, 0.0), ("d", "r4", 3.0, 5.0, 50.0)]
EXPORT = '''driver_id,ride_id,ride_distance,ride_duration,ride_prime_time
a,r1,1.5,60.0,0.0
x,short,1.0,2.0
b,"r,2",NA,61.0,25.0
x,"long, quoted",1.0,2.0,0.0,x
c,"r
3",2.0,many,0.0
x,broken,1.0
2.0,0.0
x,"short
and, quoted"

d,r4,3.0,5.0,50.0
'''


def test_damaged_records_are_set_aside_as_they_are(spark, workdir):
    os.makedirs(f"{workdir}/in")
    for part in (1, 2):
        with open(f"{workdir}/in/part-{part}.csv", "w", newline="") as out:
            out.write(EXPORT)
    counts = {tuple(r) for r in damaged_csv_ingest(spark, "rides", f"{workdir}/in", f"{workdir}/out").collect()}
    loaded = spark.read.parquet(f"{workdir}/out/loaded/whole=true")
    assert sorted(map(str, (tuple(r)[:5] for r in loaded.collect()))) == sorted(map(str, GOOD * 2))
    aside = {(r.n_fields, r.record) for r in spark.read.parquet(f"{workdir}/out/loaded/whole=false").collect()}
    assert aside == {(4, "x,short,1.0,2.0"), (6, 'x,"long, quoted",1.0,2.0,0.0,x'), (3, "x,broken,1.0"), (2, "2.0,0.0"),
                     (2, 'x,"short\nand, quoted"')}
    assert counts == {(5, 8, 8), (4, 2, 0), (6, 2, 0), (3, 2, 0), (2, 4, 0)}


def test_rows_are_compared_by_short_fingerprints_that_tell_nulls_apart(spark, workdir):
    schema = "driver_id string, driver_onboard_date string"
    os.makedirs(f"{workdir}/in")
    with open(f"{workdir}/in/part.csv", "w") as out:
        out.write('driver_id,driver_onboard_date\na,NA\nNA,b\nc,""\nd,2021-01-01\nd,2021-01-01\n')
    original = spark.createDataFrame([("a", None), ("b", None), ("c", None), ("d", "2021-01-01")], schema)
    row = csv_ingest(spark, {"drivers": f"{workdir}/in"}, {"drivers": original}, f"{workdir}/out").first()
    assert (row["rows_read"], row["rows_matching"]) == (5, 3)
    assert [f.dataType.typeName() for f in original.select(*row_fingerprint(original.columns)).schema] == ["long", "long"]

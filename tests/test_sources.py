"""Readers and writers: lossless round trips, overwrite and append, one ordered file."""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import os

import pytest
from pyspark.sql import types as T

from gridlens import schema as S
from gridlens.operators.normalize import column_names, normalize_stored
from gridlens.plans import jobs as J
from gridlens.sources import files as IO

# Awkward text values made up for the test: edge spaces, separators, quotes, line breaks, empty vs NULL.
ODD_TEXT = [" Valmora ", "a,b", 'say "hi"', "two\nlines", "", None, "back\\slash", "Valmora "]


def test_csv_round_trip_keeps_text(spark, folder):
    schema = T.StructType([T.StructField("t", T.StringType()), T.StructField("ts", T.TimestampNTZType()), T.StructField("x", T.DoubleType())])
    rows = [(t, dt.datetime(2021, 1, 1, 0, 0, 0, 123456), 0.1 + 0.2) for t in ODD_TEXT] + [(None, None, None)]
    df = spark.createDataFrame(rows, schema)
    IO.write_csv(df, f"{folder}/csv")
    back = IO.read_csv(spark, f"{folder}/csv", schema)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_delivered_csv_scan_equals_table(spark, small, folder):
    delivered = IO.read_table(spark, small, "csv_readings")
    from pyspark.sql import functions as F

    IO.write_csv(delivered.select(*[F.col(c).alias(h) for c, h in S.CSV_TEXT_COLUMNS.items()]), folder)
    back = IO.read_delivered_csv(spark, folder)
    assert back.columns == delivered.columns
    assert back.exceptAll(delivered).count() == 0 and delivered.exceptAll(back).count() == 0
    names = column_names(IO.read_csv(spark, folder)).orderBy("position").collect()
    assert [r.sanitized_name for r in names][:4] == ["Datetime__UTC_", "Country", "Zone_Id", "Carbon_intensity_gCO_eq_kWh__direct_"]


def test_avro_round_trip(spark, odd, folder):
    grid = IO.read_table(spark, odd, "grid_readings")
    IO.write_format(grid, folder, "avro")
    back = IO.read_avro(spark, folder)
    assert back.schema == grid.schema
    assert back.exceptAll(grid).count() == 0 and grid.exceptAll(back).count() == 0


def test_read_landed_rejects_unknown_extension(spark):
    for path in ("/x/a_dataset.parquet.tmp", "/x/a_dataset.json", "/x/no_extension"):
        with pytest.raises(ValueError, match="csv, avro, parquet"):
            IO.read_landed(spark, path)


def test_documents_overwrite_and_append(spark, folder):
    df = spark.createDataFrame([(2021, 1, 1.5, None), (None, None, 2.0, 3.0)], J.MONTHLY_SCHEMA)
    IO.write_documents(df, "query_2", folder)
    IO.write_documents(df, "query_2", folder)
    assert IO.read_documents(spark, "query_2", J.MONTHLY_SCHEMA, folder).count() == 2
    IO.write_documents(df, "query_2", folder, mode="append")
    back = IO.read_documents(spark, "query_2", J.MONTHLY_SCHEMA, folder)
    assert back.count() == 4 and back.exceptAll(df.union(df)).count() == 0


def test_single_csv_is_one_ordered_file(spark, small, folder):
    from gridlens.operators.summaries import yearly_stats

    stats = yearly_stats(normalize_stored(IO.read_table(spark, small, "grid_readings")))
    IO.write_csv(stats, folder, single_file=True, order_by=J.YEARLY_ORDER)
    files = glob.glob(os.path.join(folder, "part-*"))
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    keys = [(line.split(",")[0], line.split(",")[1]) for line in lines[1:]]
    as_sortable = [(c != "" and c or None, int(y) if y else None) for c, y in keys]
    expected = sorted(as_sortable, key=lambda k: ((k[0] is not None, k[0] or ""), (k[1] is not None, k[1] or 0)))
    assert as_sortable == expected


def test_overwrite_leaves_no_earlier_file(spark, folder):
    old = spark.createDataFrame([(1,)], "a INT")
    IO.write_csv(old.repartition(3), folder)
    new = spark.createDataFrame([(2,)], "a INT")
    IO.write_csv(new, folder)
    assert [r.a for r in IO.read_csv(spark, folder, old.schema).collect()] == [2]


def test_landing_round_trips_every_format(spark, odd, folder):
    grid = IO.read_table(spark, odd, "grid_readings")
    paths = J.land(grid, folder)
    for fmt, path in paths.items():
        back = J.read_landed_format(spark, path, fmt)
        same = back.toDF(*grid.columns)
        assert same.exceptAll(grid).count() == 0 and grid.exceptAll(same).count() == 0, fmt


def test_landing_keeps_empty_and_number_like_countries(spark, small, folder):
    # Country values made up for the test.
    grid = IO.read_table(spark, small, "grid_readings").limit(5)
    rows = [{**r.asDict(), S.COUNTRY_COL: c} for r, c in zip(grid.collect(), ["", None, "007", "a/b=c", " x "])]
    paths = J.land(spark.createDataFrame(rows, grid.schema), folder)
    for fmt, path in paths.items():
        back = J.read_landed_format(spark, path, fmt).toDF(*grid.columns)
        assert {r[S.COUNTRY_COL] for r in back.collect()} == {"", None, "007", "a/b=c", " x "}, fmt


def test_large_csv_file_without_line_breaks_is_split(spark, folder):
    table = spark.range(20_000).selectExpr("cast(id as string) as a", "concat('value ', id) as b")
    IO.write_csv(table, folder, single_file=True)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        back = IO.read_csv(spark, folder, line_breaks=False)
        assert back.rdd.getNumPartitions() > 1 == IO.read_csv(spark, folder).rdd.getNumPartitions()
        assert back.exceptAll(table).count() == 0 and back.count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_read_landed_under_a_root(spark, small, folder):
    grid = IO.read_table(spark, small, "grid_readings")
    IO.write_format(grid.limit(10), f"{folder}/valmora/valmora_dataset.parquet", "parquet")
    back = IO.read_landed(spark, "/valmora/valmora_dataset.parquet", root=folder)
    assert back.count() == 10 and back.columns == grid.columns


def test_documents_reject_unknown_modes(spark, folder):
    df = spark.createDataFrame([(1,)], "a INT")
    with pytest.raises(ValueError, match="overwrite"):
        IO.write_documents(df, "query_1", folder, mode="ignore")
    with pytest.raises(ValueError, match="root folder"):
        IO.write_documents(df, "query_1")


def test_landed_csv_with_other_headers_is_rejected(spark, small, folder):
    # A landed CSV file made up for the test, whose columns stand in another order.
    landed = J.csv_layout(IO.read_table(spark, small, "grid_readings").limit(5))
    IO.write_csv(landed.select(*reversed(landed.columns)), f"{folder}/{J.COUNTRY_FOLDER}=Valmora")
    with pytest.raises(Exception, match="CSV header"):
        J.read_landed_format(spark, folder, "csv").collect()


def test_landed_csv_is_compressed_and_copies_are_not_sorted(spark, small, folder, monkeypatch):
    grid = IO.read_table(spark, small, "grid_readings")
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before, during = spark.conf.get(setting), {}

    def write(df, path, fmt, **how):
        during[fmt] = int(spark.conf.get(setting))
        IO.write_format(df, path, fmt, **how)

    monkeypatch.setattr(J, "write_format", write)
    landed = J.land(grid, folder)["csv"]
    assert during["csv"] > 0 and during["avro"] > 0 and spark.conf.get(setting) == before
    files = glob.glob(f"{landed}/*/part-*")
    assert files and all(f.endswith(".csv.gz") for f in files)
    with gzip.open(files[0], "rt", encoding="utf-8") as lines:
        assert S.TIME_HEADER in next(lines)

"""Tasks hold a bounded number of readings, however large the archive is."""

import datetime as dt

from stationlens.operators import aggregates, curate
from stationlens.plans import ingest
from stationlens.schemas import RAW_READINGS


def test_repeats_are_compared_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(curate, "READINGS_PER_TASK", 100)
    rows = [(f"CA{k % 50:09d}", "20200101", "TMAX", k // 2, None, None, None, None) for k in range(3000)]
    stations = spark.createDataFrame([(f"CA{k:09d}", 1.0, 2.0, 3.0, "ON", "n") for k in range(50)],
                                     "station string, latitude double, longitude double, elevation double, state string, station_name string")
    found = curate.curate(spark.createDataFrame(rows, RAW_READINGS), stations)
    assert found.rdd.getNumPartitions() == 30
    assert found.count() == len(set(rows))


def test_keys_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(curate, "READINGS_PER_TASK", 100)
    rows = [(f"S{k % 1999}", dt.date(2020, 1, 1), "TMAX", k) for k in range(2000)]
    found = aggregates.duplicate_keys(spark.createDataFrame(rows, "station string, date date, observation string, value int"))
    assert found.rdd.getNumPartitions() == 20
    assert [tuple(r) for r in found.collect()] == [("S0", dt.date(2020, 1, 1), "TMAX", 2, 2)]


def test_layouts_are_written_without_sorting_the_rows_of_a_task(spark, small_root, monkeypatch):
    written, name = [], "spark.sql.maxConcurrentOutputFileWriters"
    monkeypatch.setattr(ingest, "write_partitioned", lambda obs, path, f=ingest.write_partitioned, **more: (
        written.append(int(spark.conf.get(name))), f(obs, path, **more)))
    before = spark.conf.get(name)
    assert ingest.layout_report(spark, small_root).count() > 0
    assert len(written) == 3 and min(written) >= 14 and spark.conf.get(name) == before


def test_extracts_are_written_in_small_tasks(spark, small_root, monkeypatch):
    written, name = [], "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    monkeypatch.setattr(ingest, "write_partitioned", lambda obs, path, f=ingest.write_partitioned, **more: (
        written.append(spark.conf.get(name)), f(obs, path, **more)))
    before = spark.conf.get(name)
    assert ingest.build_regional_extract(spark, small_root).count() > 0
    assert written == [ingest.EXTRACT_TASK] and spark.conf.get(name) == before

"""Tables delivered as folders, interrupted builds, late corrections and
records that stop early."""

import datetime as dt
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stationlens.operators.coverage import frost_free_period, growing_season
from stationlens.operators.forecast import next_day_rows
from stationlens.plans import analytics, dashboards, ingest, store, streams
from stationlens.plans.archive import curated_observations, derive_curated
from stationlens.schemas import CURATED_COLUMNS
from stationlens.sinks.writers import read_csv_typed, write_csv, write_partitioned
from stationlens.sources.summaries import read_daily_summaries, summaries_long
from stationlens.sources.tables import register_tables
from stationlens.streaming.fixes import compact, current_table
from tests.conftest import as_bag


def _archive(small_root, root, parts):
    """A copy of the archive with readings and fixes as folders of files."""
    root.mkdir()
    shutil.copyfile(f"{small_root}/station_lines.parquet", root / "station_lines.parquet")
    for name in ("readings", "reading_fixes"):
        table, folder = pq.read_table(f"{small_root}/{name}.parquet"), root / f"{name}.parquet"
        folder.mkdir()
        for k in range(parts):
            pq.write_table(table.slice(k * table.num_rows // parts,
                                       (k + 1) * table.num_rows // parts - k * table.num_rows // parts),
                           folder / f"part-{k}.parquet")
    return str(root)


def test_streams_read_folders_and_single_files_and_resume(spark, small_root, tmp_path):
    folder = _archive(small_root, tmp_path / "archive", 3)
    expected = as_bag(derive_curated(spark, small_root).collect())
    fixed = as_bag(ingest.apply_reading_fixes(spark, small_root).collect())
    for root in (folder, small_root, folder):
        assert as_bag(streams.incremental_curation(spark, root).collect()) == expected
        assert as_bag(streams.streaming_fix_upsert(spark, root).collect()) == fixed
    # A file that arrives later is added to the table of the first calls.
    late = pq.read_table(f"{small_root}/readings.parquet").slice(0, 1)
    late = late.set_column(0, "station", pa.array([next(r["station"] for r in derive_curated(
        spark, small_root).limit(1).collect())])).set_column(1, "date", pa.array(["20240229"]))
    late = late.set_column(2, "observation", pa.array(["TMAX"])).set_column(5, "qflag", pa.array([None], pa.string()))
    pq.write_table(late, tmp_path / "archive" / "readings.parquet" / "part-9.parquet")
    assert streams.incremental_curation(spark, folder).count() == len(expected) + 1


def test_store_sees_a_replaced_file_of_equal_size(spark, small_root, tmp_path):
    root = _archive(small_root, tmp_path / "archive", 2)
    inputs = [f"{root}/readings.parquet"]
    before = store.input_digest(spark, inputs)
    part = tmp_path / "archive" / "readings.parquet" / "part-0.parquet"
    data = part.read_bytes()
    part.write_bytes(data[:-1] + data[-1:])
    import os
    os.utime(part, (1, 1))
    assert store.input_digest(spark, inputs) != before


def test_store_recovers_from_a_build_that_stopped(spark, small_root, tmp_path, monkeypatch):
    root = _archive(small_root, tmp_path / "archive", 1)

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(store, "_commit", stop)
        try:
            curated_observations(spark, root)
        except KeyboardInterrupt:
            pass
    first, second = (curated_observations(spark, root).inputFiles() for _ in range(2))
    assert first and sorted(first) == sorted(second)


def _obs(spark, rows):
    return spark.createDataFrame(
        [("CA1", dt.date.fromisoformat(d), e, v, 50.0, -100.0, None, "MB", "A") for d, e, v in rows],
        "station string, date date, observation string, value int, latitude double, longitude double, "
        "elevation double, state string, station_name string")


def test_late_old_fix_after_compaction(spark, tmp_path):
    base, log, new_base, new_log = (str(tmp_path / n) for n in ("base", "log", "base2", "log2"))
    write_partitioned(_obs(spark, [("2020-01-01", "TMAX", 1)]), base, by=("observation",))
    fix = lambda value, day: _obs(spark, [("2020-01-01", "TMAX", value)]).withColumn(
        "delivered_at", F.lit(dt.datetime(2025, 1, day)))
    fix(3, 20).write.parquet(f"{log}/batch_id=0")
    compact(spark, base, log, new_base, new_log)
    fix(2, 10).write.parquet(f"{new_log}/batch_id=0")
    fix(9, 30).write.parquet(f"{new_log}/batch_id=1")
    (tmp_path / "log2" / "batch_id=1" / "_SUCCESS").unlink()  # still being written
    assert [r.value for r in current_table(spark, new_base, new_log).select(*CURATED_COLUMNS).collect()] == [3]


def test_forecast_start_doesn_t_depend_on_row_order(spark):
    rows = [("2020-01-02", "TMAX", v) for v in (5, 9, 7)]
    assert {next_day_rows(_obs(spark, r)).first().yesterdays_value for r in (rows, rows[::-1])} == {9}


def test_seasons_of_records_that_stop(spark):
    assert frost_free_period(_obs(spark, [("2020-10-01", "TMIN", -5)])).first().frost_free_days is None
    both = [("2020-05-01", "TMIN", -1), ("2020-10-01", "TMIN", -5)]
    assert frost_free_period(_obs(spark, both)).first().frost_free_days == 152
    warm = [(f"2020-04-{d:02d}", "TAVG", 90) for d in range(1, 7)]
    assert growing_season(_obs(spark, warm)).first().growing_season_days is None
    assert growing_season(_obs(spark, [*warm, ("2020-12-31", "TAVG", 60)])).first().growing_season_days == 275


def test_empty_text_survives_csv(spark, tmp_path):
    df = spark.createDataFrame([(1, "", "a"), (2, None, "a"), (3, "x", "b")], "n int, name string, state string")
    write_csv(df, str(tmp_path / "out"), by=("state",))
    assert sorted(map(tuple, read_csv_typed(spark, str(tmp_path / "out"), df.schema).collect())) == \
        sorted(map(tuple, df.collect()))


def test_summaries_with_upper_case_headers(spark, tmp_path):
    for k in range(4):
        element = "SNOW" if k % 2 else "PRCP"
        (tmp_path / f"{k}.csv").write_text(
            f'"STATION","DATE","LATITUDE","LONGITUDE","ELEVATION","NAME","{element}","{element}_ATTRIBUTES"\n'
            f'"CA{k}","2020-01-01","50.0","-100.0","10.0","A, MB CA","{k}",",,C"\n')
    wide = read_daily_summaries(spark, [str(tmp_path / f"{k}.csv") for k in range(4)])
    found = sorted((r.station, r.observation, r.value) for r in summaries_long(wide).collect())
    assert found == [(f"CA{k}", "SNOW" if k % 2 else "PRCP", k) for k in range(4)]
    assert wide._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 2


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filters_skip_stored_decades(spark, small_root):
    assert "decade" in _plan(analytics.daily_element_counts_2010(spark, small_root)).split("PartitionFilters")[1][:400]
    screen = _plan(dashboards.snow_screen(spark, small_root))
    assert "2015-01-01" in screen.split("PushedFilters")[1]


def test_sorted_queries_keep_their_order(spark, medium_root):
    orders = {
        analytics.station_record_counts: ("-number_of_observations", "station", "observation"),
        analytics.daily_element_counts_2010: ("date", "observation"),
        analytics.snow_depth_ranking: ("-value", "station"),
    }
    for query, keys in orders.items():
        rows = query(spark, medium_root).collect()
        key = lambda r: [-r[k[1:]] if k[0] == "-" else r[k] for k in keys]
        assert len(rows) > 10 and [key(r) for r in rows] == sorted(map(key, rows)), query


def test_summary_files_in_folders_with_odd_names(spark, tmp_path):
    folder = tmp_path / "daily + more 100%"
    folder.mkdir()
    (folder / "a b.csv").write_text("STATION,DATE,PRCP\nX,2020-01-01,5\n")
    assert [tuple(r) for r in read_daily_summaries(spark, str(folder)).collect()] == [("X", "2020-01-01", "5")]
    (tmp_path / "bare.csv").write_text("X,2020-01-01,5\n")
    with pytest.raises(ValueError, match="header"):
        read_daily_summaries(spark, str(tmp_path / "bare.csv"))


def test_registration_leaves_tables_of_the_same_name(spark, tmp_path):
    spark.sql(f"CREATE TABLE stations USING parquet LOCATION '{tmp_path}/own' AS SELECT 1 AS mine")
    try:
        for name in ("o", "s"):
            spark.range(3).write.parquet(str(tmp_path / name))
        counts = register_tables(spark, str(tmp_path / "o"), str(tmp_path / "s")).collect()
        assert sorted(map(tuple, counts)) == [("observations", 3), ("stations", 3)]
        spark.catalog.dropTempView("stations")
        assert spark.table("stations").columns == ["mine"]
    finally:
        spark.catalog.dropTempView("observations")
        spark.sql("DROP TABLE spark_catalog.default.stations")

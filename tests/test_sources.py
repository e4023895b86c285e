"""Readers and helpers that the named queries do not exercise directly.

Station ids, names and readings written here are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from stationlens.operators import forecast as fc
from stationlens.plans import forecasting as FC
from stationlens.plans import ingest as I
from stationlens.plans.archive import derive_curated
from stationlens.sinks.writers import write_partitioned
from stationlens.sources.readings import read_observations, scan_filtered
from stationlens.sources.summaries import read_daily_summaries, summaries_long
from stationlens.sources.tables import read_partitions
from stationlens.streaming.fixes import compact, current_table
from tests.conftest import as_bag

HEADER_A = '"STATION","DATE","LATITUDE","LONGITUDE","ELEVATION","NAME","PRCP","PRCP_ATTRIBUTES"'
HEADER_B = ('"STATION","DATE","LATITUDE","LONGITUDE","ELEVATION","NAME","PRCP","PRCP_ATTRIBUTES",'
            '"SNOW","SNOW_ATTRIBUTES"')


def test_summaries_with_different_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        HEADER_A.lower() + '\n"CA000000001","2019-01-01","49.5","-123.2","10.0","TEST, BC CA","12",",,C,0700"\n')
    (tmp_path / "b.csv").write_text(
        HEADER_B.lower() + '\n"CA000000002","2019-01-02","50.0","-120.0","5.0","OTHER, BC CA","","",'
        '"30","T,,C,"\n')
    wide = read_daily_summaries(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")])
    rows = {(r.station, r.observation): r for r in summaries_long(wide).collect()}
    assert set(rows) == {("CA000000001", "PRCP"), ("CA000000002", "SNOW")}
    a = rows[("CA000000001", "PRCP")]
    assert (a.value, a.mflag, a.sflag, a.obstime, a.date) == (12, None, "C", "0700", dt.date(2019, 1, 1))
    assert rows[("CA000000002", "SNOW")].mflag == "T"


def test_country_files_and_source_side_filters(spark, tmp_path):
    (tmp_path / "CA000000001.csv").write_text("CA000000001,20190101,TMAX,10,,,C,\nCA000000001,20190101,PRCP,3,,,C,\n")
    (tmp_path / "US000000002.csv").write_text("US000000002,20190101,TMAX,20,,,C,\n")
    canadian = read_observations(spark, str(tmp_path), country_files="CA")
    assert {r.station for r in canadian.collect()} == {"CA000000001"}
    tmax = scan_filtered(spark, str(tmp_path), F.col("observation") == "TMAX", ["station", "value"])
    assert sorted(map(tuple, tmax.collect())) == [("CA000000001", 10), ("US000000002", 20)]


def test_partition_selection_prunes(spark, small_root, tmp_path):
    path = str(tmp_path / "obs")
    write_partitioned(derive_curated(spark, small_root), path, by=("observation",))
    chosen = read_partitions(spark, path, observation=["TMAX", "NOPE"])
    assert {r.observation for r in chosen.select("observation").distinct().collect()} == {"TMAX"}
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(observation" in plan or "PartitionFilters: [observation" in plan


def test_compaction_equals_the_current_table(spark, small_root, tmp_path):
    from stationlens.operators.curate import select_readings
    from stationlens.plans.archive import load
    from stationlens.sources.stations import parse_stations_fixed
    from stationlens.streaming.fixes import merge_fix_batch
    base, log, out = (str(tmp_path / n) for n in ("base", "log", "compacted"))
    write_partitioned(derive_curated(spark, small_root), base)
    lines = load(spark, small_root, "station_lines")
    batch = select_readings(load(spark, small_root, "reading_fixes"), keep=("delivered_at",))
    merge_fix_batch(batch, 0, parse_stations_fixed(lines)[0], lines, log)
    compact(spark, base, log, out, f"{log}-next")
    expected = I.apply_fixes(derive_curated(spark, small_root), I.accepted_fixes(spark, small_root))
    assert as_bag(current_table(spark, out, str(tmp_path / "no-log")).collect()) == \
        as_bag(expected.collect())


def test_split_is_disjoint_and_evaluation_beats_the_mean(spark, medium_root, tmp_path):
    pairs = FC.training_pairs(spark, medium_root)
    train, validation = fc.split_train_validation(pairs)
    n, t, v = pairs.count(), train.count(), validation.count()
    assert t + v == n and train.join(validation, list(fc.SPLIT_KEY), "left_semi").count() == 0
    model = fc.train_forecaster(train)
    (row,) = fc.evaluate_forecaster(model, validation).collect()
    assert row.r2 > 0 and row.rmse > 0

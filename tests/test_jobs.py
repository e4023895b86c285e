"""Writers, layouts and the forecasting jobs."""

import gzip
import math
import os

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from stationlens.plans import forecasting as FC
from stationlens.plans import ingest as I
from stationlens.plans.archive import load
from stationlens.schemas import RAW_READINGS
from stationlens.sinks.writers import layout_report, read_archive_parts, resplit_csv
from tests.conftest import as_bag, duck


def test_resplit_bounds_file_size_and_round_trips(spark, small_root, tmp_path):
    raw = load(spark, small_root, "readings")
    out = str(tmp_path / "parts")
    resplit_csv(raw, out, max_records=500)
    for folder, _, files in os.walk(out):
        for f in files:
            if f.endswith(".gz"):
                with gzip.open(os.path.join(folder, f), "rt") as fh:
                    assert sum(1 for _ in fh) <= 500
    back = read_archive_parts(spark, out, RAW_READINGS).drop("year")
    assert as_bag(back.collect()) == as_bag(map(empty_as_null, raw.collect()))


def test_resplit_archive_query_keeps_every_row(spark, small_root):
    back = I.resplit_archive(spark, small_root)
    expected = duck(small_root).sql(I.RESPLIT_ARCHIVE_SQL).fetchall()
    assert as_bag(back.collect()) == as_bag(expected)


def empty_as_null(row):
    """CSV has no empty text apart from NULL: an empty field reads back as NULL."""
    return tuple(None if v == "" else v for v in row)


def test_layout_report_matches_files_on_disk(spark, small_root, tmp_path):
    obs = load(spark, small_root, "readings").where(F.col("station").startswith("CA"))
    path = str(tmp_path / "obs")
    obs.write.partitionBy("observation").parquet(path)
    report = {r.partition: (r.files, r.bytes) for r in layout_report(spark, path).collect()}
    expected = {}
    for folder, _, files in os.walk(path):
        data = [f for f in files if not f.startswith(("_", "."))]
        if data:
            rel = os.path.relpath(folder, path)
            expected[rel] = (len(data), sum(os.path.getsize(os.path.join(folder, f)) for f in data))
    assert report == expected


def test_training_reports_a_useful_model(spark, medium_root):
    (row,) = FC.train_forecaster(spark, medium_root).collect()
    pairs = FC.training_pairs(spark, medium_root).count()
    assert row.n_train + row.n_validation == pairs
    assert 0.70 <= row.n_train / pairs <= 0.80
    assert row.r2 > 0 and math.isfinite(row.rmse)


def test_saved_model_reloads_and_predicts_the_same(spark, small_root, tmp_path):
    model, flagged = FC.fit_and_save(spark, small_root, str(tmp_path / "model"))
    again = PipelineModel.load(str(tmp_path / "model"))
    sample = flagged.withColumn("value", F.col("value").cast("double"))
    a = [r.prediction for r in model.transform(sample).orderBy("station", "observation", "date").collect()]
    b = [r.prediction for r in again.transform(sample).orderBy("station", "observation", "date").collect()]
    assert a == b


def test_training_pairs_readings_once(spark, small_root, tmp_path, monkeypatch):
    read, name = [], "spark.sql.files.maxPartitionBytes"
    monkeypatch.setattr(FC.fc, "train_forecaster", lambda pairs, seed, f=FC.fc.train_forecaster: (
        read.append((pairs.inputFiles(), spark.conf.get(name))), f(pairs, seed))[1])
    _, flagged = FC.fit_and_save(spark, small_root, str(tmp_path / "model"))
    ((files, size),) = read
    assert files and all("/training_pairs/" in f for f in files) and sorted(flagged.inputFiles()) == sorted(files)
    assert size == FC.PAIRS_PER_TASK != spark.conf.get(name)


def test_forecasts_one_per_station_for_the_next_day(spark, small_root):
    rows = FC.forecast_next_day(spark, small_root).collect()
    latest = dict(duck(small_root).sql(
        I.BUILD_CURATED_SQL.replace("SELECT * FROM curated",
                                    "SELECT station, max(date) + 1 FROM curated "
                                    "WHERE observation = 'TMAX' AND value IS NOT NULL GROUP BY station")
    ).fetchall())
    assert {r.station: r.date for r in rows} == {s: d.date() if hasattr(d, "date") else d
                                                for s, d in latest.items()}
    assert all(math.isfinite(r.prediction) and r.observation == "TMAX" for r in rows)

"""Streaming jobs: a stop and restart at any point, replayed batches and
repeats arriving in different batches leave the same final table as the
batch jobs."""

import os

import pyarrow.parquet as pq

from stationlens.operators.curate import select_readings
from stationlens.plans import ingest as I
from stationlens.plans.archive import derive_curated, load
from stationlens.sources.stations import parse_stations_fixed
from stationlens.sources.tables import read_curated
from stationlens.streaming.curation import merge_new_rows, start_incremental_curation
from stationlens.streaming.fixes import current_table, merge_fix_batch, start_fix_merge
from stationlens.sinks.writers import write_partitioned
from tests.conftest import as_bag


def split_into_files(src: str, folder: str, parts: int, sort_by=None, extra=None):
    table = pq.read_table(src)
    if sort_by:
        table = table.sort_by(sort_by)
    n = table.num_rows
    names = []
    for i in range(parts):
        piece = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        names.append(os.path.join(folder, f"part-{i:03d}.parquet"))
        pq.write_table(piece, names[-1])
    if extra is not None:
        names.append(os.path.join(folder, "part-late.parquet"))
        pq.write_table(extra, names[-1])
    return names


def test_incremental_curation_survives_restart_and_repeats(spark, small_root, tmp_path):
    staged = tmp_path / "staged"
    staged.mkdir()
    # The last file repeats the first rows, as a redelivered archive would.
    first_rows = pq.read_table(f"{small_root}/readings.parquet").slice(0, 500)
    files = split_into_files(f"{small_root}/readings.parquet", str(staged), 4, extra=first_rows)
    source = tmp_path / "incoming"
    source.mkdir()
    lines = load(spark, small_root, "station_lines")
    out, ckpt = str(tmp_path / "observations"), str(tmp_path / "checkpoint")
    for batch in (files[:2], files[2:]):  # stop after two files, restart for the rest
        for f in batch:
            os.rename(f, source / os.path.basename(f))
        q = start_incremental_curation(spark, str(source), lines, out, ckpt, max_files_per_trigger=1)
        q.awaitTermination()
    expected = derive_curated(spark, small_root)
    assert as_bag(read_curated(spark, out).collect()) == as_bag(expected.collect())


def test_replayed_curation_batch_appends_nothing(spark, small_root, tmp_path):
    out = str(tmp_path / "observations")
    rows = derive_curated(spark, small_root).limit(200)
    merge_new_rows(spark, rows, out)
    merge_new_rows(spark, rows, out)
    assert read_curated(spark, out).count() == rows.count()


def test_fix_merge_survives_restart_and_late_old_fixes(spark, small_root, tmp_path):
    fixes_path = f"{small_root}/reading_fixes.parquet"
    staged = tmp_path / "staged"
    staged.mkdir()
    table = pq.read_table(fixes_path).sort_by("delivered_at")
    # A late file re-sends the earliest half of the fixes: older deliveries
    # that must not replace the newer ones already merged.
    late = table.slice(0, table.num_rows // 2)
    files = split_into_files(fixes_path, str(staged), 3, sort_by="delivered_at", extra=late)
    source = tmp_path / "incoming"
    source.mkdir()
    lines = load(spark, small_root, "station_lines")
    base, log, ckpt = (str(tmp_path / n) for n in ("base", "log", "checkpoint"))
    write_partitioned(derive_curated(spark, small_root), base)
    for batch in (files[:1], files[1:]):
        for f in batch:
            os.rename(f, source / os.path.basename(f))
        q = start_fix_merge(spark, str(source), lines, log, ckpt, max_files_per_trigger=1)
        q.awaitTermination()
    got = current_table(spark, base, log)
    expected = I.apply_fixes(derive_curated(spark, small_root), I.accepted_fixes(spark, small_root))
    assert as_bag(got.collect()) == as_bag(expected.collect())


def test_replayed_fix_batch_is_all_or_nothing(spark, small_root, tmp_path):
    lines = load(spark, small_root, "station_lines")
    stations = parse_stations_fixed(lines)[0]
    batch = select_readings(load(spark, small_root, "reading_fixes"), keep=("delivered_at",))
    log = str(tmp_path / "log")
    merge_fix_batch(batch, 0, stations, lines, log)
    once = spark.read.parquet(log).collect()
    merge_fix_batch(batch, 0, stations, lines, log)
    assert as_bag(spark.read.parquet(log).collect()) == as_bag(once)

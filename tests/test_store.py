"""The curated store: same rows as deriving, and a new delivery never reads
a stale store."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq

from stationlens.plans import analytics as A
from stationlens.plans.archive import curated_observations, derive_curated
from tests.conftest import as_bag


def test_store_equals_derivation(spark, small_root):
    assert as_bag(curated_observations(spark, small_root).collect()) == \
        as_bag(derive_curated(spark, small_root).collect())
    spark.conf.set("stationlens.store.enabled", "false")
    try:
        derived = as_bag(A.state_monthly_wind_profile(spark, small_root).collect())
    finally:
        spark.conf.unset("stationlens.store.enabled")
    assert derived == as_bag(A.state_monthly_wind_profile(spark, small_root).collect())


def test_new_delivery_gets_a_new_store(spark, small_root, tmp_path):
    root = tmp_path / "archive"
    root.mkdir()
    for name in ("readings", "station_lines"):
        shutil.copyfile(f"{small_root}/{name}.parquet", root / f"{name}.parquet")
    before = A.count_by_element(spark, str(root)).collect()
    table = pq.read_table(root / "readings.parquet")
    # One more made-up reading for a station of the file, on a new day.
    station = next(s for s in table.column("station").to_pylist() if s.startswith("CA"))
    extra = pa.table({c: [v] for c, v in zip(table.column_names,
                                             [station, "20200301", "TMAX", 1, None, None, "C", None])},
                     schema=table.schema)
    pq.write_table(pa.concat_tables([table, extra]), root / "readings.parquet")
    after = A.count_by_element(spark, str(root)).collect()
    assert sum(r["count"] for r in after) == sum(r["count"] for r in before) + 1

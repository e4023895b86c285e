"""Properties: month records round-trip, quality sides partition any input,
and results do not depend on the number of shuffle partitions."""

import calendar
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stationlens.functions.filters import filter_quality_flagged, filter_quality_passed
from stationlens.plans import analytics as A
from stationlens.sources.dly import read_dly_long, read_dly_wide
from tests.conftest import as_bag

FLAG = st.sampled_from([" ", "T", "I", "7", "S"])
SLOT = st.one_of(
    st.just((-9999, " ", " ", " ")),
    st.tuples(st.integers(-9998, 99999), FLAG, FLAG, FLAG),
)
RECORD = st.tuples(
    st.sampled_from(["CA000000001", "USC00000002"]),
    st.integers(1890, 2024), st.integers(1, 12),
    st.sampled_from(["TMAX", "PRCP", "SNWD"]),
    st.lists(SLOT, min_size=31, max_size=31),
)


def render(record) -> str:
    station, year, month, element, slots = record
    body = "".join(f"{v:>5}{m}{q}{s}" for v, m, q, s in slots)
    return f"{station}{year:04d}{month:02d}{element}{body}"


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(RECORD, min_size=1, max_size=4))
def test_month_records_round_trip(spark, records):
    lines = spark.createDataFrame([(render(r),) for r in records], "line string")
    wide = read_dly_wide(lines).collect()
    def flag(c):
        return None if c == " " else c

    expected = [(s, y, m, e, [(v, flag(a), flag(b), flag(c)) for v, a, b, c in slots])
                for s, y, m, e, slots in records]
    got = [(r.station, r.year, r.month, r.element, [tuple(d) for d in r.days]) for r in wide]
    assert sorted(got) == sorted(expected)
    long_rows = read_dly_long(lines).collect()
    want = []
    for s, y, m, e, slots in records:
        last = calendar.monthrange(y, m)[1]
        for d, (v, a, b, c) in enumerate(slots, start=1):
            if v != -9999 and d <= last:
                want.append((s, dt.date(y, m, d), e, v, flag(a), flag(b), flag(c)))
    assert sorted(map(tuple, long_rows)) == sorted(want)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.sampled_from(["", " ", "  ", "I", "X", " Z"])), max_size=12))
def test_quality_sides_partition(spark, flags):
    df = spark.createDataFrame([(i, f) for i, f in enumerate(flags)], "k int, qflag string")
    passed = {r.k for r in filter_quality_passed(df).collect()}
    flagged = {r.k for r in filter_quality_flagged(df).collect()}
    assert passed.isdisjoint(flagged) and passed | flagged == set(range(len(flags)))


def test_results_do_not_depend_on_partition_count(spark, small_root):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(as_bag(A.daily_wind_temperature(spark, small_root).collect()))
            results.append(as_bag(A.state_monthly_wind_profile(spark, small_root).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[2] and results[1] == results[3]

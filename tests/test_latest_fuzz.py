"""The current snapshot against a brute-force choice on generated events
full of ties, missing versions and invalid times (made-up rows)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snapwright.operators.latest import current_snapshots
from snapwright.schema import event_schema

BASE = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)

row = st.tuples(
    st.sampled_from(["o1", "o2", "o3", "o1 ", None]),
    st.one_of(st.integers(0, 3).map(lambda h: (BASE + dt.timedelta(hours=h)).strftime("%Y-%m-%dT%H:%M:%S.000Z")),
              st.sampled_from(["", "n/a", "2024-02-30T10:00:00.000Z", None])),
    st.sampled_from([None, "9", "10", "11", "x", "010"]),
    st.integers(0, 2),
)


def expected(rows):
    best = {}
    for i, (key, text, version, arrival) in enumerate(rows):
        if key is None or text in (None, "", "n/a") or text.startswith("2024-02-30"):
            continue
        v = int(version) if version is not None and version.isdigit() else None
        rank = (text, v is not None, v or 0, arrival, f"f{i:03d}")
        if key not in best or rank > best[key][0]:
            best[key] = (rank, f"f{i:03d}")
    return {k: v[1] for k, v in best.items()}


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=25))
def test_current_snapshot_matches_brute_force(spark, rows):
    data = [
        (f"f{i:03d}", BASE + dt.timedelta(minutes=a), k, t, v)
        for i, (k, t, v, a) in enumerate(rows)
    ]
    df = spark.createDataFrame(
        data, "file_name string, arrived_at timestamp, txt_detl_idt_pedi_pgto string, dat_atui string, num_ulti_vers_sist string"
    )
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in event_schema().fields
              if f.name not in ("txt_detl_idt_pedi_pgto", "dat_atui", "num_ulti_vers_sist")]
    got = {r[0]: r[1] for r in current_snapshots(df.select("*", *others)).select("txt_detl_idt_pedi_pgto", "file_name").collect()}
    assert got == expected(rows)

"""The instant parser against Python's own parser on generated text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from snapwright.functions.time import parse_instant

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|[+-]\d{2}:\d{2})$")


def python_instant(text: str):
    if not ISO.match(text):
        return None
    try:
        return dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None


def two(n):
    return st.integers(0, n).map(lambda v: f"{v:02d}")


zone = st.one_of(
    st.just("Z"),
    st.tuples(st.sampled_from("+-"), two(14), st.sampled_from(["00", "30", "45"])).map(lambda t: f"{t[0]}{t[1]}:{t[2]}"),
)
texts = st.one_of(
    st.tuples(
        st.integers(1990, 2030), two(13), two(32), two(25), two(61), two(61), st.integers(0, 999), zone
    ).map(lambda t: f"{t[0]:04d}-{t[1]}-{t[2]}T{t[3]}:{t[4]}:{t[5]}.{t[6]:03d}{t[7]}"),
    st.text(alphabet="0123456789-:TZ.+ /", max_size=30),
)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts, min_size=300, max_size=300))
def test_parser_agrees_with_python(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    got = [r[0] for r in df.select(parse_instant("t")).collect()]
    for text, value in zip(batch, got):
        want = python_instant(text)
        assert (value is None) == (want is None), text
        if want is not None:
            assert abs(value.timestamp() - want.timestamp()) < 1e-3, text

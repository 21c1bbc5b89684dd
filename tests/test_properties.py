"""Property tests: Spark expressions against plain Python on random text."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vitrine.functions.payload import END_MARKER, START_MARKER, payload_slice
from vitrine.functions.text import strip_ws

WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0        　"
text = st.text(alphabet=st.sampled_from(list(WS) + list("ab é​\U0001fa91")), max_size=12)
pieces = st.lists(st.sampled_from(["x", "é", "[1]", START_MARKER, END_MARKER, "\U0001fa91", ""]),
                  max_size=8).map("".join)
SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(text, min_size=1, max_size=100))
def test_strip_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    got = [r["s"] for r in df.select("i", strip_ws("t").alias("s")).orderBy("i").collect()]
    assert got == [v.strip() for v in values]


def python_slice(raw):
    i, j = raw.find(START_MARKER), raw.rfind(END_MARKER)
    if i < 0 or j < 0 or j < i + len(START_MARKER):
        return None
    return raw[i + len(START_MARKER):j]


@SETTINGS
@given(st.lists(pieces, min_size=1, max_size=100))
def test_payload_slice_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, raw string")
    got = [r["p"] for r in df.select("i", payload_slice("raw").alias("p")).orderBy("i").collect()]
    assert got == [python_slice(v) for v in values]

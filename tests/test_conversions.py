"""Text conversions agree with plain-Python definitions on generated and odd text."""

import re
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from survey_mart.functions.conversions import fold, text_to_bool, text_to_long, text_to_timestamp

SPACES = " \t\n"
INTEGER = re.compile(r"[+-]?[0-9]+")


BLANKS = "".join(chr(c) for c in range(0x21))


def long_of(text):
    if text is None:
        return None
    t = text.strip(BLANKS)
    if not INTEGER.fullmatch(t):
        return None
    v = int(t)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def bool_of(text):
    if text is None:
        return None
    return {"true": True, "false": False}.get(text.strip(" ").lower())


ODD = [None, "", " ", "007", " 42 ", "\t5\n", "\xa05", "+7", "-0", "12.0", "1e3", "0x1F", "9223372036854775807",
       "9223372036854775808", "TRUE", " False ", "yes", "1", "t", "truex"]

texts = st.one_of(
    st.none(),
    st.text(alphabet="0123456789+-. eE\t\n", max_size=8),
    st.sampled_from(["true", "false", "True", "FALSE", " true", "tru", "yes"]),
    st.integers(min_value=-(2 ** 70), max_value=2 ** 70).map(str),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts, min_size=50, max_size=200))
def test_integer_and_boolean_text(spark, values):
    rows = [(v,) for v in values + ODD]
    df = spark.createDataFrame(rows, "t string")
    got = df.select("t", text_to_long("t").alias("n"), text_to_bool("t").alias("b")).collect()
    for r in got:
        assert r["n"] == long_of(r["t"]), r["t"]
        assert r["b"] == bool_of(r["t"]), r["t"]


def test_timestamps_keep_wall_clock_and_ignore_zones(spark):
    cases = {
        "2024-01-29 09:00:00": datetime(2024, 1, 29, 9),
        "2024-01-29T09:00:00Z": datetime(2024, 1, 29, 9),
        "2024-01-29T09:00:00-07:00": datetime(2024, 1, 29, 9),
        "2024-01-29 09:00:00.250": datetime(2024, 1, 29, 9, 0, 0, 250000),
        "2024-01-29": datetime(2024, 1, 29),
        "29/01/2024": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    for r in df.select("t", text_to_timestamp("t").alias("ts")).collect():
        assert r["ts"] == cases[r["t"]], r["t"]


def test_fold_ignores_case_and_trailing_spaces_only(spark):
    df = spark.createDataFrame([("Agree  ",), (" Agree",), ("AGREE",), ("agree\t",)], "t string")
    assert [r[0] for r in df.select(fold("t")).collect()] == ["agree", " agree", "agree",
                                                              "agree\t"]

"""Property tests: tokenizer, 32-bit wrap and region lookup against plain Python."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlake.functions.payload import parse_int32, scale_int32
from fleetlake.functions.text import space_tokens
from fleetlake.operators.regions import assign_region

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def jvm_split(line):
    parts = line.split(" ")
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    if parts == [""] and line != "":
        return []
    return parts


@SETTINGS
@given(st.lists(st.text(alphabet=" ab\té,", max_size=12), min_size=1, max_size=40))
def test_tokenizer_matches_jvm_split(spark, lines):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, v string")
    got = {r.i: r.t for r in df.select("i", space_tokens(F.col("v")).alias("t")).collect()}
    assert got == {i: jvm_split(x) for i, x in enumerate(lines)}


@SETTINGS
@given(st.lists(st.tuples(st.integers(-2**31, 2**31 - 1), st.integers(-2**31, 2**31 - 1)), min_size=1, max_size=40))
def test_parse_then_wrap_matches_int_arithmetic(spark, pairs):
    df = spark.createDataFrame([(str(a), m) for a, m in pairs], "p string, m bigint")
    out = df.select(scale_int32(parse_int32(F.col("p"))["value"], F.col("m")).alias("s")).collect()
    assert [r.s for r in out] == [((a * m + 2**31) % 2**32) - 2**31 for a, m in pairs]


@SETTINGS
@given(st.lists(st.text(alphabet="0123456789abcdef_", min_size=1, max_size=6), min_size=9, max_size=60, unique=True),
       st.lists(st.text(alphabet="0123456789abcdef_", max_size=8), min_size=1, max_size=60))
def test_region_lookup_matches_counting(spark, bounds, keys):
    bounds = sorted(bounds)
    df = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "i int, rowkey string")
    got = {r.i: r.region for r in assign_region(df, bounds).collect()}
    assert got == {i: sum(1 for b in bounds if b <= k) for i, k in enumerate(keys)}

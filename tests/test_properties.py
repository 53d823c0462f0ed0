"""Property tests: generated records and lines, many per Spark job."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from recordflow.functions.text import split_words, utf16_length
from tests.test_functions import java_split_space

people_lists = st.lists(
    st.tuples(st.text(max_size=40), st.text(max_size=40),
              st.integers(min_value=-2 ** 31, max_value=2 ** 31 - 1)),
    min_size=1, max_size=40)
line_lists = st.lists(st.text(alphabet=" \tab,é😀", max_size=20), min_size=1, max_size=60)


@settings(max_examples=12, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=line_lists)
def test_split_words_and_lengths(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = df.select(split_words("line"), utf16_length("line")).collect()
    assert [r[0] for r in got] == [java_split_space(x) for x in lines]
    assert [r[1] for r in got] == [len(x.encode("utf-16-le")) // 2 for x in lines]


@settings(max_examples=10, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1,
                       max_size=80))
def test_java_double_text_is_shortest(spark, values):
    from recordflow.functions.numbers import java_double_text
    from tests.test_functions import java_double_model
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = [r[0] for r in df.select(java_double_text("d")).collect()]
    assert got == [java_double_model(v) for v in values]
    assert all(float(text) == v for text, v in zip(got, values))

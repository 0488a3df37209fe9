"""Encoding then decoding gives back exactly the rows that went in."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from carpulse.schemas import ENRICHED, READING
from carpulse.sources.messages import decode_json, encode_json

# Generated text for the test: any characters but lone surrogates, which
# UTF-8 cannot carry, with quotes, backslashes and control characters likely.
TEXT = st.one_of(
    st.none(),
    st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12),
    st.sampled_from(['"', "\\", "'", "\n", "\u0000", "{}", "Weiß", " 10000013", ""]),
)
INT = st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1))
DOUBLE = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64))


def reading_rows():
    return st.lists(st.tuples(TEXT, TEXT, TEXT, INT, INT, INT), min_size=1, max_size=25)


def enriched_rows():
    return st.lists(st.tuples(TEXT, TEXT, TEXT, INT, INT, INT, DOUBLE, TEXT, TEXT, TEXT, TEXT), min_size=1, max_size=25)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=reading_rows())
def test_reading_round_trip(spark, rows):
    df = spark.createDataFrame(rows, READING)
    assert Counter(tuple(r) for r in decode_json(encode_json(df), READING).collect()) == Counter(rows)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=enriched_rows())
def test_enriched_round_trip(spark, rows):
    df = spark.createDataFrame(rows, ENRICHED)
    assert Counter(tuple(r) for r in decode_json(encode_json(df), ENRICHED).collect()) == Counter(rows)

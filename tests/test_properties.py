"""Property tests over generated inputs: event-time parsing."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from carpulse.functions import parse_event_time
from tests.helpers import parse_time

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Generated near-miss event times: valid and impossible dates and clocks,
# either separator, fractions, padding and junk.
DIGITS2 = st.integers(0, 99).map(lambda n: f"{n:02d}")
DATE = st.builds(lambda y, m, d: f"{y}-{m}-{d}", st.sampled_from(["2024", "2026", "1999", "26"]), DIGITS2, DIGITS2)
CLOCK = st.builds(lambda h, m, s, f: f"{h}:{m}:{s}{f}", DIGITS2, DIGITS2, DIGITS2,
                  st.sampled_from(["", ".5", ".250", ".123456", "."]))
EVENT_TIME = st.one_of(
    st.builds(lambda pad, d, sep, c, tail: f"{pad}{d}{sep}{c}{tail}", st.sampled_from(["", " ", "  ", "\t"]), DATE,
              st.sampled_from([" ", "T", "  ", "t", "_"]), CLOCK, st.sampled_from(["", " ", "Z", "x"])),
    DATE,
    st.text(max_size=8),
    st.none(),
)


@SETTINGS
@given(texts=st.lists(EVENT_TIME, min_size=1, max_size=40))
def test_event_time_parsing_matches_reference_parser(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_event_time("t")).collect()]
    assert got == [parse_time(t) for t in texts]

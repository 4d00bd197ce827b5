"""Generated inputs against plain-Python statements of the same rules.

Each example is a batch of values evaluated in one Spark job.
"""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetbeat.functions import event_time

MAX_EPOCH = 253402300799


def epoch_rule(text):
    """A plain integer in 0..MAX_EPOCH after trimming spaces, else None."""
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[0-9]+", t):
        return None
    v = int(t)
    return v if v <= MAX_EPOCH else None


epoch_texts = st.one_of(
    st.none(),
    st.integers(min_value=-10, max_value=10**13).map(str),
    st.text(alphabet="0123456789 .-+eEx\t", max_size=14),
    st.integers(min_value=0, max_value=10**9).map(lambda n: f"  {n} "),
)


@settings(max_examples=6, deadline=None)
@given(st.lists(epoch_texts, min_size=20, max_size=60))
def test_event_time_matches_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.s for r in df.select("i", F.unix_seconds(event_time("t")).alias("s")).collect()}
    assert [got[i] for i in range(len(texts))] == [epoch_rule(t) for t in texts]


counts = st.tuples(st.integers(min_value=0, max_value=5000), st.integers(min_value=0, max_value=5000))

"""Property tests of the custom operators against brute force."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meteolake.functions.jsondoc import document_kind
from meteolake.operators.runs import consecutive_runs

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _runs_brute_force(rows):
    out = set()
    by_key: dict = {}
    for key, pos, value in rows:
        by_key.setdefault(key, {})[pos] = value
    for key, values in by_key.items():
        positions = sorted(values)
        start = prev = positions[0]
        total = values[start]
        for p in positions[1:]:
            if p == prev + 1:
                total += values[p]
            else:
                out.add((key, start, prev, prev - start + 1, total))
                start, total = p, values[p]
            prev = p
        out.add((key, start, prev, prev - start + 1, total))
    return out


@SETTINGS
@given(
    positions=st.dictionaries(
        st.tuples(st.integers(1, 3), st.integers(-40, 120)), st.integers(1, 5), min_size=1, max_size=80
    ),
    width=st.integers(1, 12),
)
def test_runs_match_brute_force(spark, positions, width):
    rows = [(k, p, v) for (k, p), v in positions.items()]
    df = spark.createDataFrame(rows, "key int, pos long, value long")
    got = {
        (r.key, r.run_start, r.run_end, r.length, r.sum_value)
        for r in consecutive_runs(df, ["key"], "pos", sums=["value"], bucket_width=width).collect()
    }
    assert got == _runs_brute_force(rows)


def _strict_kind(text):
    stripped = text.strip(" \t\n\r")
    if not stripped:
        return "empty"

    def reject(value):
        raise ValueError(value)

    try:
        value = json.loads(stripped, parse_constant=reject)
    except ValueError:
        return "malformed"
    if isinstance(value, dict):
        return "object"
    if isinstance(value, list):
        return "array"
    return "scalar"


JSON_PIECES = st.sampled_from(
    ['{"a": 1}', "[1, 2]", "null", "5", '"x"', "{}", "[]", " ", "\n", "}", "]", ",", "{", "[", "x", "'a'", "NaN", ':', '"k"', "0", "-1.5e3"]
)


@SETTINGS
@given(pieces=st.lists(JSON_PIECES, min_size=0, max_size=5))
def test_document_kind_matches_strict_parser(spark, pieces):
    # Made-up documents glued from JSON fragments, valid and broken.
    texts = ["".join(pieces), " ".join(pieces)]
    df = spark.createDataFrame([(t,) for t in texts], "body string")
    got = [r.kind for r in df.select(document_kind(F.col("body")).alias("kind")).collect()]
    assert got == [_strict_kind(t) for t in texts]

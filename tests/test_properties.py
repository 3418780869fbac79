"""Property checks on random inputs: rounding, positions and softmax."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snoutline.functions.columns import log_softmax, round_places, softmax
from snoutline.operators.positions import ordered_positions

finite = st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False)


@settings(max_examples=5, deadline=None)
@given(st.lists(finite, min_size=1, max_size=60), st.integers(min_value=0, max_value=6))
def test_round_places_matches_python_round(spark, values, places):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = [r[0] for r in df.select(round_places("x", places)).collect()]
    assert got == [round(v, places) for v in values]


def test_round_places_below_one_unit(spark):
    cases = [(v, p) for p in range(0, 7) for v in ((0.5) / 10**p, -(0.5) / 10**p, 0.7 / 10**p, 0.3 / 10**p, 1.5 / 10**p)]
    df = spark.createDataFrame([(float(v), p) for v, p in cases], "x double, p int")
    for p in range(0, 7):
        rows = df.where(F.col("p") == p).select("x", round_places("x", p).alias("r")).collect()
        assert [r["r"] for r in rows] == [round(r["x"], p) for r in rows]


@settings(max_examples=5, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 10**6)), min_size=1, max_size=80, unique_by=lambda t: t[1]),
    st.integers(min_value=1, max_value=7),
)
def test_positions_equal_sorted_order(spark, rows, buckets):
    df = spark.createDataFrame(rows, "g string, k long").repartition(3)
    got = {(r["g"], r["k"]): r["position"] for r in ordered_positions(df, order_by=["k"], group_by=["g"], num_buckets=buckets).collect()}
    for g in {g for g, _ in rows}:
        keys = sorted(k for gg, k in rows if gg == g)
        assert [got[(g, k)] for k in keys] == list(range(len(keys)))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(min_value=-700, max_value=700), min_size=1, max_size=40), st.sampled_from([1.0, 12.0]))
def test_softmax_matches_numpy(spark, logits, temperature):
    df = spark.createDataFrame([(logits,)], "z array<double>")
    row = df.select(softmax("z", temperature).alias("p"), log_softmax("z", temperature).alias("lp")).first()
    z = np.asarray(logits) / temperature
    want = np.exp(z - z.max()) / np.exp(z - z.max()).sum()
    assert np.allclose(row["p"], want, rtol=1e-9, atol=1e-300)
    assert math.isclose(sum(row["p"]), 1.0, rel_tol=1e-9)
    shifted = z - z.max()
    assert np.allclose(row["lp"], shifted - np.log(np.exp(shifted).sum()), rtol=1e-9, atol=1e-9)


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.text(min_size=1, max_size=5), st.integers(min_value=1, max_value=10_000), min_size=1, max_size=30))
def test_stratified_quotas_add_up(counts):
    from snoutline.operators.splits import stratified_quotas

    quotas = stratified_quotas(sorted(counts.items()), 0.3)
    n = sum(counts.values())
    held = math.ceil(3 * n / 10)
    assert sum(h for h, _ in quotas.values()) == held
    assert sum(t for _, t in quotas.values()) == math.ceil(held / 2)
    for label, (h, t) in quotas.items():
        assert 0 <= t <= h <= counts[label]

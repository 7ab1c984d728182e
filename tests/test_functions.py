"""Column functions against exact Python arithmetic on generated values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from vitrine.functions.money import half_up_ratio, line_amount, safe_ratio, to_cents
from vitrine.functions.text import normalize_category, normalize_city
from vitrine.functions.times import event_hour, utc_compact_label, utc_millis_text, window_end_after

MS = st.integers(min_value=0, max_value=4_102_444_800_000)  # up to 2100-01-01


def half_up(value: Fraction, scale: int) -> float:
    quantum = Fraction(1, 10 ** scale)
    steps = abs(value) / quantum
    whole = int(steps + Fraction(1, 2))
    return float((1 if value >= 0 else -1) * whole * quantum)


@settings(max_examples=25, deadline=None)
@given(st.lists(MS, min_size=1, max_size=50))
def test_utc_text_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "ms bigint")
    got = df.select("ms", utc_compact_label("ms").alias("a"), utc_millis_text("ms").alias("b"),
                    event_hour("ms").alias("h"), window_end_after("ms", 30_000).alias("w")).collect()
    for r in got:
        when = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=r.ms)
        assert r.a == when.strftime("%Y%m%d%H%M%S")
        assert r.b == when.strftime("%Y-%m-%d %H:%M:%S.") + f"{r.ms % 1000:03d}"
        assert r.h == when.hour
        assert r.w == (r.ms // 30_000 + 1) * 30_000


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(0, 10**6)), min_size=1,
                max_size=50), st.sampled_from([0, 2, 4]))
def test_half_up_ratio_is_exact(spark, pairs, scale):
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    for r in df.select("n", "d", half_up_ratio("n", "d", scale).alias("q")).collect():
        assert r.q == (None if r.d == 0 else half_up(Fraction(r.n, r.d), scale))


def test_known_roundings_and_ratios(spark):
    df = spark.createDataFrame([(1.005, 0.0), (-2.345, 4.0), (None, 2.0)], "p double, t double")
    got = df.select(to_cents("p").alias("c"), safe_ratio("p", "t").alias("s")).collect()
    assert [(None if r.c is None else float(r.c), r.s) for r in got] == [
        (1.01, None), (-2.35, -2.345 / 4.0), (None, None)]


def test_text_normalisation(spark):
    # Made-up spellings: padded, upper-case, tab-terminated and decomposed accents.
    cities = [" são paulo ", "RIO DE JANEIRO", "mogi-mirim", "Vila Aurora\t",
              "São Paulo", "", None, "a  b"]
    df = spark.createDataFrame([(c,) for c in cities], "city string")
    got = [r.x for r in df.select(normalize_city("city").alias("x")).collect()]
    assert got == ["São Paulo", "Rio De Janeiro", "Mogi-mirim", "Vila Aurora\t",
                   "São Paulo", "", None, "A  B"]
    cats = spark.createDataFrame([(" Livros ",), ("\tcasa",), (None,)], "category string")
    once = cats.select(normalize_category("category").alias("c"))
    twice = once.select(normalize_category("c").alias("c"))
    assert [r.c for r in once.collect()] == ["livros", "\tcasa", None]
    assert once.collect() == twice.collect()

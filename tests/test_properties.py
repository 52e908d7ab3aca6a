"""Properties over small generated tables."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spcflow.operators.keys import insert_new
from spcflow.operators.patching import toggle_flags

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

codes = st.sampled_from(["A", "B", "C", "D", None])


@SETTINGS
@given(stored=st.lists(codes, max_size=4), batch=st.lists(codes, min_size=1, max_size=8), seed=st.integers(0, 99))
def test_guarded_insert_is_idempotent_and_order_free(spark, stored, batch, seed):
    target = spark.createDataFrame([(c,) for c in stored], "code string")
    rows = [(i, c) for i, c in enumerate(batch)]
    b = spark.createDataFrame(rows, "seq long, code string")
    new = insert_new(target, b, ["code"], [F.col("seq")])
    got = sorted((r.seq, r.code) for r in new.collect())
    # first batch row per code (NULL is a code too), codes already stored skipped
    want = sorted({c: (i, c) for i, c in reversed(rows)}.values(), key=lambda x: x[0])
    want = [x for x in want if x[1] not in stored]
    assert got == sorted(want)
    shuffled = spark.createDataFrame(sorted(rows, key=lambda r: (r[0] * 7 + seed) % 11), "seq long, code string")
    assert sorted((r.seq, r.code) for r in insert_new(target, shuffled, ["code"], [F.col("seq")]).collect()) == got
    again = insert_new(target.unionByName(new.select("code")), b, ["code"], [F.col("seq")])
    assert again.count() == 0


@SETTINGS
@given(flags=st.lists(st.sampled_from([True, False, None]), min_size=1, max_size=6),
       toggles=st.lists(st.integers(0, 5), max_size=10))
def test_toggles_flip_by_parity(spark, flags, toggles):
    t = spark.createDataFrame(list(enumerate(flags)), "id long, on boolean")
    tg = spark.createDataFrame([(x,) for x in toggles], "id long")
    got = {r.id: r.on for r in toggle_flags(t, tg, "id", "on").collect()}
    for i, f in enumerate(flags):
        odd = toggles.count(i) % 2 == 1
        assert got[i] == ((not f) if (odd and f is not None) else f)

"""The top-1 operator against a brute-force sort, on random rows with NULLs and ties."""

from datetime import date, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from leadflow.operators.relational import asc, desc, first_per_key

rows_strategy = st.lists(
    st.tuples(
        st.integers(0, 3),                                          # key
        st.one_of(st.none(), st.integers(0, 5)),                    # days after a base date, or NULL
        st.one_of(st.none(), st.sampled_from(["10", "9", "a", ""])),  # text tie-breaker
        st.one_of(st.none(), st.integers(-2, 2)),                   # number
    ),
    min_size=1,
    max_size=25,
)
BASE = date(2024, 1, 1)


def brute_force(rows):
    """Per key: date descending with NULLs last, then text and number ascending with NULLs first."""
    def sort_key(r):
        k, d, t, n = r
        return (d is None, -(d or 0), t is not None, t or "", n is not None, n or 0)
    best = {}
    for r in sorted(rows, key=sort_key):
        best.setdefault(r[0], r)
    return sorted(best.values(), key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_first_per_key_matches_brute_force(spark, rows):
    data = [(k, None if d is None else BASE + timedelta(days=d), t, n) for k, d, t, n in rows]
    df = spark.createDataFrame(data, "k int, d date, t string, n int")
    got = first_per_key(df, ["k"], [desc("d", nulls_first=False), asc("t"), asc("n")]).collect()
    got = sorted(((r.k, None if r.d is None else (r.d - BASE).days, r.t, r.n) for r in got), key=repr)
    assert got == brute_force(rows)

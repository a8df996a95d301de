"""Property checks of settling on small random deliveries (made up for the test)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickerlens.operators.settle import settle_quotes

SCHEMA = "ticker string, open double, close double, adj_close double, low double, high double, volume bigint, date date, loaded_at timestamp"
PRICE = st.one_of(st.none(), st.sampled_from([0.0, 1e-05, 9.5, 10.5, 12.0]))
ROW = st.tuples(
    st.sampled_from(["AAA", "aaa", "BBB"]),
    PRICE,
    PRICE,
    PRICE,
    PRICE,
    PRICE,
    st.one_of(st.none(), st.sampled_from([0, 5, 3_000_000_000])),
    st.one_of(st.none(), st.sampled_from([dt.date(2017, 1, 3), dt.date(2017, 1, 4)])),
    st.sampled_from([dt.datetime(2017, 1, 5, 1), dt.datetime(2017, 2, 1, 9)]),
)


def brute_force(rows):
    """Settling written out directly: latest load per key, least low, greatest of the rest."""
    out = {}
    keys = {(r[0], r[7]) for r in rows if r[7] is not None}
    for key in keys:
        group = [r for r in rows if (r[0], r[7]) == key]
        latest = max(r[8] for r in group)
        top = [r for r in group if r[8] == latest]

        def pick(i, f):
            vals = [r[i] for r in top if r[i] is not None]
            return f(vals) if vals else None

        out[key] = (key[0], key[1], pick(1, max), pick(2, max), pick(3, max), pick(4, min), pick(5, max), pick(6, max), latest)
    return sorted(out.values(), key=repr)


def settled(spark, rows):
    return sorted((tuple(r) for r in settle_quotes(spark.createDataFrame(rows, SCHEMA)).collect()), key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=12))
def test_settle_matches_brute_force_and_ignores_order(spark, rows):
    expected = brute_force(rows)
    assert settled(spark, rows) == expected
    assert settled(spark, list(reversed(rows))) == expected


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=10), extra=ROW)
def test_earlier_load_of_existing_key_changes_nothing(spark, rows, extra):
    dated = [r for r in rows if r[7] is not None]
    if not dated:
        return
    target = dated[0]
    earliest = min(r[8] for r in rows if (r[0], r[7]) == (target[0], target[7]))
    stale = (target[0], *extra[1:7], target[7], earliest - dt.timedelta(days=1))
    assert settled(spark, rows + [stale]) == settled(spark, rows)

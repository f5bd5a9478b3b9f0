"""Retention against a plain-Python brute force on generated activity with odd rows."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerloom.operators.retention import AS_CODED, DOCUMENTED, retention

START = dt.datetime(2020, 12, 30, 22, 0)

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", "d", None]),
        st.one_of(st.none(), st.integers(min_value=0, max_value=8 * 24).map(lambda h: START + dt.timedelta(hours=h))),
    ),
    max_size=40,
)


def ratio(num: int, den: int) -> Decimal:
    return (Decimal(num) / Decimal(den)).quantize(Decimal("0.000000001"), rounding=ROUND_HALF_UP)


def brute_force(rows, mode):
    timed = [(u, t.date()) for u, t in rows if t is not None]
    if mode == DOCUMENTED:
        timed = [(u, d) for u, d in timed if u is not None]
    if not timed:
        return []
    first = {}
    for u, d in timed:
        first[u] = min(first.get(u, d), d)
    dates = sorted({d for _, d in timed})
    if mode == DOCUMENTED:
        dates = [dates[0] + dt.timedelta(days=i) for i in range((dates[-1] - dates[0]).days + 1)]
    out, prev = [], 0
    for d in dates:
        if mode == AS_CODED:
            total = sum(1 for _, x in timed if x == d)
            new = max(1, sum(1 for v in first.values() if v == d))
        else:
            total = len({u for u, x in timed if x == d})
            new = sum(1 for v in first.values() if v == d)
        if prev:
            out.append((d, new, total, prev, ratio(total - new, prev)))
        prev = total
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_retention_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "user_id string, created_at timestamp_ntz")
    for mode in (AS_CODED, DOCUMENTED):
        got = [
            (r["date"], r["new_users"], r["total_users"], r["prev_total_users"], r["retention_rate"])
            for r in retention(df, "user_id", "created_at", mode=mode).orderBy("date").collect()
        ]
        assert got == brute_force(rows, mode), mode

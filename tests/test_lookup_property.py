"""The lookup join against a plain-Python brute force on generated keys with odd rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerloom.operators.lookup import lookup_join

keys = st.sampled_from(["k1", "k2", "k3", None])
names = st.sampled_from(["Ana", "Bo", "Cruz", None])

left_rows = st.lists(st.tuples(keys, st.sampled_from(["w1", "w2", None])), max_size=30)
right_rows = st.lists(st.tuples(keys, names), max_size=12)


def first_name_of(right, key):
    """First right row of a key: by first_name ascending, NULLs last."""
    candidates = [n for k, n in right if k == key]
    if not candidates:
        return None, False
    present = sorted(n for n in candidates if n is not None)
    return (present[0] if present else None), True


def brute_force(left, right):
    out = []
    for key, user in left:
        name, found = first_name_of(right, key) if key is not None else (None, False)
        out.append((key, key if found else user, name, found))
    return sorted(out, key=repr)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=left_rows, right=right_rows)
def test_lookup_matches_brute_force(spark, left, right):
    ldf = spark.createDataFrame(left, "id2 string, user_id string")
    rdf = spark.createDataFrame(right, "id string, first_name string")
    out = lookup_join(ldf, rdf, "id2", "id", prefix="user_", matched="m")
    got = sorted(((r["id2"], r["user_id"], r["user_first_name"], r["m"]) for r in out.collect()), key=repr)
    assert got == brute_force(left, right)

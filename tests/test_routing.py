from ledgerloom import payments
from ledgerloom.operators.routing import route


def test_routes_follow_case_but_not_spaces(spark):
    rows = [
        ("COP", "USDv", "cash_in"),
        ("usdv", "ves", "cash_out"),
        ("USDV", "USDv", "p2p"),
        ("USDv", "COP", None),
        ("COP ", "USDv", None),
        (None, "USDv", None),
        ("", "USDv", None),
        ("USDv", None, None),
    ]
    df = spark.createDataFrame([(a, b) for a, b, _ in rows], "asset_src string, asset_dst string")
    got = [r["transaction_type"] for r in route(df, payments.ROUTES).collect()]
    assert got == [t for _, _, t in rows]

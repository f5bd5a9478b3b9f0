"""Declared schemas of the three raw sources, in source column order."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
DEC = T.DecimalType(38, 9)
INT = T.IntegerType()
BIGINT = T.LongType()
BOOL = T.BooleanType()


def _schema(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# User documents: only these three fields are used; other document fields are ignored.
USER_DOCUMENTS = _schema([("_id", S), ("firstName", S), ("createdAt", S)])

# The document store's export kept as a table: a line number and the document's JSON text.
DOCUMENT_LINES = _schema([("line", BIGINT), ("document", S)])

# Ledger export: the 25 columns of the ledger table; amounts are the exact text of an
# unbounded numeric.
TRANSACTIONS = _schema(
    [
        ("id", S),
        ("id2", S),
        ("account_id_dst", S),
        ("account_id_src", S),
        ("amount_dst", S),
        ("amount_dst_usd", S),
        ("amount_src", S),
        ("amount_src_usd", S),
        ("asset_dst", S),
        ("asset_src", S),
        ("contact_dst", S),
        ("created_at", TS),
        ("description", S),
        ("order_id", S),
        ("service_name", S),
        ("short_id", S),
        ("state", S),
        ("sync_date", TS),
        ("type", S),
        ("updated_at", TS),
        ("user_id", S),
        ("user_type", S),
        ("v", S),
        ("wallet_dst", S),
        ("wallet_src", S),
    ]
)

TRANSACTION_AMOUNTS = ("amount_dst", "amount_dst_usd", "amount_src", "amount_src_usd")

# Remittance operations: the 58 columns of the remittance table; text payloads stay unparsed.
REMITTANCES = _schema(
    [
        ("id", BIGINT),
        ("amount_after_cost_gateway", DEC),
        ("amount_after_fee", DEC),
        ("amount_dst", DEC),
        ("amount_fee", DEC),
        ("amount_total", DEC),
        ("amount_total_usd", DEC),
        ("btc_buy", DEC),
        ("btc_buy_cost", DEC),
        ("btc_profit", DEC),
        ("btc_profit_cost", DEC),
        ("btc_sell", DEC),
        ("btc_sell_cost", DEC),
        ("callback_confirmation_request_at", TS),
        ("callback_confirmation_request_body", S),
        ("cost_gateway", DEC),
        ("created_at", TS),
        ("created_by_user", S),
        ("created_via", S),
        ("created_via_app_version", INT),
        ("currency_dst", S),
        ("currency_src", S),
        ("customer", S),
        ("customer_type", S),
        ("deposit_status", BOOL),
        ("fee", DEC),
        ("fee_fixed_gateway", DEC),
        ("fee_gateway", DEC),
        ("files", S),
        ("gross_profit", DEC),
        ("history", S),
        ("is_sync", BOOL),
        ("payment", S),
        ("payment_method", S),
        ("payment_methods", S),
        ("payment_provider", S),
        ("payment_response", S),
        ("priority", S),
        ("profit_total", DEC),
        ("profit_total_usd", DEC),
        ("quote", S),
        ("quote_fixed", S),
        ("reactions", S),
        ("receipt_times", INT),
        ("receipt_url", S),
        ("recipient", S),
        ("reference", S),
        ("remaining_dst", DEC),
        ("status", S),
        ("stocks", S),
        ("stocks_customer", S),
        ("stocks_profit", S),
        ("tags", S),
        ("teller", S),
        ("updated_at", TS),
        ("user_processor", S),
        ("v", S),
        ("v1", S),
    ]
)

SOURCES = {
    "users": ("app_users", USER_DOCUMENTS),
    "transactions": ("core_transactions", TRANSACTIONS),
    "remittances": ("remittances", REMITTANCES),
}

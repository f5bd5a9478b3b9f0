"""Payment-domain presets: the three contracts, the currency routes, the remittance roles and
the normalizers that turn raw source rows into contract field names and forms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import code_to_string
from ledgerloom.operators.contracts import Contract, Field
from ledgerloom.operators.routing import Route
from ledgerloom.sources import schemas

# Routes of the ledger: (transaction type, source currency, destination currency), lower-cased.
ROUTES = (
    Route("cash_in", "cop", "usdv"),
    Route("cash_out", "usdv", "ves"),
    Route("p2p", "usdv", "usdv"),
)
TRANSACTION_TYPES = tuple(r.name for r in ROUTES)
PRODUCTS = TRANSACTION_TYPES + ("remittances",)

# Remittance columns that hold a user document id, each looked up in the users table.
REMITTANCE_ROLES = ("created_by_user", "customer", "teller", "user_processor")

# Users table of the warehouse.
USERS = Contract(
    "users",
    (
        Field("id", "string", required=True),
        Field("first_name", "string"),
        Field("created_at", "timestamp_ntz"),
    ),
)



def _tx_fields() -> tuple[Field, ...]:
    required = {"id", "created_at", "user_id"}
    out = []
    for f in schemas.TRANSACTIONS.fields:
        dtype = "decimal(38,9)" if f.name in schemas.TRANSACTION_AMOUNTS else f.dataType.simpleString()
        out.append(Field(f.name, dtype, required=f.name in required))
    return tuple(out)


# Transaction tables of the warehouse: the 25 ledger columns, the route and the owner's details.
# ``transaction_type`` is required but may be absent before routing (partial validation).
TRANSACTIONS = Contract(
    "transactions",
    _tx_fields()
    + (
        Field("transaction_type", "string", required=True, allowed=TRANSACTION_TYPES),
        Field("user_first_name", "string"),
        Field("user_created_at", "timestamp_ntz"),
    ),
    partial=("transaction_type", "user_first_name", "user_created_at"),
)

# The ledger rules that decide validity before routing and lookup.
TRANSACTION_CHECKS = Contract(
    "transactions",
    tuple(
        f
        for f in TRANSACTIONS.fields
        if f.name in ("id", "user_id", "created_at") + schemas.TRANSACTION_AMOUNTS
    ),
)

# What decides whose activity a ledger row is, and whether it counts.
ACTIVITY_COLUMNS = (
    "id", "id2", "user_id", "created_at", "updated_at", "asset_src", "asset_dst", *schemas.TRANSACTION_AMOUNTS
)

_REMITTANCE_TEXT_CODES = ("id", "created_via_app_version", "receipt_times")


def _remittance_fields() -> tuple[Field, ...]:
    out = []
    for f in schemas.REMITTANCES.fields:
        if f.name in _REMITTANCE_TEXT_CODES:
            out.append(Field(f.name, "string", required=f.name == "id"))
        elif f.name in ("v", "v1"):
            out.append(Field(f.name, "string", nullable=False))
        else:
            out.append(Field(f.name, f.dataType.simpleString()))
    for role in REMITTANCE_ROLES:
        out += [
            Field(f"{role}_id", "string"),
            Field(f"{role}_first_name", "string"),
            Field(f"{role}_created_at", "timestamp_ntz"),
        ]
    return tuple(out)


# Remittance table of the warehouse: 58 columns (three integer codes as text) and the details of
# the four users each remittance names. ``v`` and ``v1`` may be absent but never NULL.
REMITTANCES = Contract("remittances", _remittance_fields())

REMITTANCE_CHECKS = Contract(
    "remittances", tuple(f for f in REMITTANCES.fields if f.name in ("id", "v", "v1"))
)


# A remittance as a text dump holds it: every column converts from text, and the same three are required.
REMITTANCE_DUMP = Contract(
    "remittance dump",
    tuple(Field(f.name, f.dataType.simpleString(), required=f.name in ("id", "v", "v1")) for f in schemas.REMITTANCES.fields),
)


def normalize_users(raw: DataFrame) -> DataFrame:
    """Warehouse names for the used document fields; the time stays text. Nothing is validated,
    and a missing field is NULL."""
    def pick(name: str):
        return F.col(name) if name in raw.columns else F.lit(None).cast("string")

    return raw.select(
        pick("_id").cast("string").alias("id"),
        pick("firstName").alias("first_name"),
        pick("createdAt").alias("created_at"),
    )


def normalize_remittances(raw: DataFrame) -> DataFrame:
    """Integer codes as text: id and app version lose the value 0 (it means 'none'), while a
    receipt count of 0 stays ``'0'``."""
    return raw.withColumns(
        {
            "id": code_to_string(F.col("id")),
            "created_via_app_version": code_to_string(F.col("created_via_app_version")),
            "receipt_times": F.col("receipt_times").cast("string"),
        }
    )

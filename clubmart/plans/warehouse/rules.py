"""Constraints and column defaults for the four warehouse tables."""

from clubmart import schemas
from clubmart.functions.contacts import MOBILE_DIGITS
from clubmart.functions.text import is_digits
from clubmart.operators.constraints import LOAD_TIME, TableRules, ValueRule

NON_NEGATIVE = ValueRule("at least 0", lambda value: value >= 0)
POSITIVE = ValueRule("above 0", lambda value: value > 0)
MOBILE_NUMBER = ValueRule(
    f"{MOBILE_DIGITS} digits", lambda value: is_digits(value, MOBILE_DIGITS)
)
KNOWN_STATUS = ValueRule(
    "pending or completed", lambda value: value.isin(schemas.PENDING, schemas.COMPLETED)
)

RULES = {
    "members": TableRules(
        schemas.MEMBERS,
        unique=[["member_id"]],
        values={"mobile_no": MOBILE_NUMBER},
        defaults={"loaded_at": LOAD_TIME},
    ),
    "catalog_items": TableRules(
        schemas.CATALOG_ITEMS,
        unique=[["item_id"], ["item_name", "manufacturer_name"]],
        values={"cost": NON_NEGATIVE, "weight_kg": POSITIVE},
    ),
    "purchases": TableRules(
        schemas.PURCHASES,
        unique=[["transaction_id"]],
        values={
            "total_price": NON_NEGATIVE,
            "total_weight_kg": NON_NEGATIVE,
            "status": KNOWN_STATUS,
        },
        parents={"member_id": "members"},
        defaults={"transaction_ts": LOAD_TIME, "status": schemas.PENDING},
    ),
    "purchase_lines": TableRules(
        schemas.PURCHASE_LINES,
        unique=[["transaction_id", "item_id"]],
        values={
            "quantity": POSITIVE,
            "unit_price": NON_NEGATIVE,
            "unit_weight_kg": POSITIVE,
        },
        parents={"transaction_id": "purchases", "item_id": "catalog_items"},
    ),
}

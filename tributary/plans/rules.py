"""The validation rules of every feed, in evaluation order."""

from __future__ import annotations

from tributary.functions.parsing import int_text_sql, time_text_sql
from tributary.operators.quality import Checks, RuleSet

# Order statuses that raise no warning; other values (other case, padding,
# 'returned') are kept but flagged.
VALID_STATUSES = ("pending", "completed", "cancelled", "refunded")

# Customer regions accepted by the CRM check; anything else is rejected.
VALID_REGIONS = ("AMER", "EMEA", "APAC")


def _in_list(values: tuple[str, ...]) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


ORDER_CHECKS = Checks(
    reject=RuleSet.of(
        ("missing_order_id", "order_id IS NULL"),
        ("missing_or_invalid_quantity", f"{int_text_sql('quantity')} IS NULL"),
        ("non_positive_quantity", f"{int_text_sql('quantity')} <= 0"),
        ("missing_or_invalid_amount", "amount IS NULL"),
        ("non_positive_amount", "amount <= 0"),
    ),
    warn=RuleSet.of(("unknown_status", f"status NOT IN {_in_list(VALID_STATUSES)}")),
)

# The same, for shops that book a return as a negative order; zero is still an error.
ORDER_CHECKS_WITH_RETURNS = Checks(
    reject=RuleSet.of(
        ("missing_order_id", "order_id IS NULL"),
        ("missing_or_invalid_quantity", f"{int_text_sql('quantity')} IS NULL"),
        ("zero_quantity", f"{int_text_sql('quantity')} = 0"),
        ("missing_or_invalid_amount", "amount IS NULL"),
        ("zero_amount", "amount = 0"),
    ),
    warn=ORDER_CHECKS.warn,
)

_CUSTOMER_ID = ("missing_customer_id", "customer_id IS NULL")
_UPDATED_AT = ("missing_or_invalid_updated_at", f"{time_text_sql('updated_at')} IS NULL")

CRM_CHECKS = Checks(
    reject=RuleSet.of(
        _CUSTOMER_ID,
        _UPDATED_AT,
        ("invalid_region", f"region IS NULL OR region NOT IN {_in_list(VALID_REGIONS)}"),
    )
)

FINANCE_CHECKS = Checks(reject=RuleSet.of(_CUSTOMER_ID, _UPDATED_AT))

PRODUCT_CHECKS = Checks(reject=RuleSet.of(("missing_product_id", "product_id IS NULL")))

INVENTORY_CHECKS = Checks(
    reject=RuleSet.of(
        ("missing_sku", "sku IS NULL"),
        ("missing_warehouse_id", "warehouse_id IS NULL"),
        ("missing_or_invalid_quantity", f"{int_text_sql('quantity_on_hand')} IS NULL"),
        ("negative_quantity", f"{int_text_sql('quantity_on_hand')} < 0"),
    )
)

CHECKS = {
    "sap_orders": ORDER_CHECKS,
    "webshop_orders": ORDER_CHECKS,
    "crm_customers": CRM_CHECKS,
    "finance_credit_scores": FINANCE_CHECKS,
    "finance_abc_classes": FINANCE_CHECKS,
    "mdm_products": PRODUCT_CHECKS,
    "prodman_prices": PRODUCT_CHECKS,
    "wms_inventory": INVENTORY_CHECKS,
}

"""Business rules shipped with the engine.

Each rule names the **bad** rows of one column with a Spark SQL predicate in
which ``{column}`` stands for the target column and the audited table may be
referred to as ``t``.  Bounds are [0, 0]: a single violating row fails.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ShippedRule:
    rule_id: str
    table: str
    column: str
    rule_sql: str
    low: float = 0.0
    high: float = 0.0


# The twelve shipped rules on the home schema: id, table, column, predicate.
SHIPPED_RULES = [
    ShippedRule("positive_balance", "CUSTOMER", "C_ACCTBAL", "{column} < 0"),
    ShippedRule("phone_format", "CUSTOMER", "C_PHONE", "NOT REGEXP_LIKE({column}, '^[0-9+() -]+$')"),
    ShippedRule("mktsegment_allowed_values", "CUSTOMER", "C_MKTSEGMENT",
                "{column} NOT IN ('AUTOMOBILE', 'BUILDING', 'MACHINERY', 'HOUSEHOLD', 'FURNITURE')"),
    ShippedRule("order_status_valid", "ORDERS", "O_ORDERSTATUS", "{column} NOT IN ('O', 'F', 'P')"),
    ShippedRule("order_price_positive", "ORDERS", "O_TOTALPRICE", "{column} <= 0"),
    ShippedRule("discount_range_valid", "LINEITEM", "L_DISCOUNT", "{column} NOT BETWEEN 0 AND 1"),
    ShippedRule("tax_range_valid", "LINEITEM", "L_TAX", "{column} NOT BETWEEN 0 AND 1"),
    ShippedRule("quantity_positive", "LINEITEM", "L_QUANTITY", "{column} <= 0"),
    ShippedRule("shipdate_coherence", "LINEITEM", "L_SHIPDATE", "{column} > t.L_RECEIPTDATE"),
    ShippedRule("available_qty_nonnegative", "PARTSUPP", "PS_AVAILQTY", "{column} < 0"),
    ShippedRule("nation_region_valid", "NATION", "N_REGIONKEY", "{column} NOT IN (0, 1, 2, 3, 4)"),
    ShippedRule("order_priority_valid", "ORDERS", "O_ORDERPRIORITY",
                "{column} NOT IN ('1-URGENT', '2-HIGH', '3-MEDIUM', '4-NOT SPECIFIED', '5-LOW')"),
]

# Rules on the audited retail sales table.
SALES_RULES = [
    ShippedRule("sales_quantity_positive", "STORE_SALES", "SS_QUANTITY", "{column} <= 0"),
    ShippedRule("sales_price_below_list", "STORE_SALES", "SS_SALES_PRICE", "{column} > t.SS_LIST_PRICE"),
]

RULES_BY_ID = {r.rule_id: r for r in SHIPPED_RULES + SALES_RULES}


def predicate_sql(rule: ShippedRule) -> str:
    """The rule's predicate with its target column substituted."""
    return rule.rule_sql.replace("{column}", f"`{rule.column}`")


"""Audit jobs against plain SQL over the same tables, on regular and odd data."""

from __future__ import annotations

import pytest

from tessera.jobs import audit
from tests.oracle import assert_same, duck

CASES = [
    (audit.positive_balance, audit.POSITIVE_BALANCE_SQL),
    (audit.mktsegment_allowed_values, audit.MKTSEGMENT_ALLOWED_VALUES_SQL),
    (audit.order_status_valid, audit.ORDER_STATUS_VALID_SQL),
    (audit.order_price_positive, audit.ORDER_PRICE_POSITIVE_SQL),
    (audit.order_priority_valid, audit.ORDER_PRIORITY_VALID_SQL),
    (audit.discount_range_valid, audit.DISCOUNT_RANGE_VALID_SQL),
    (audit.tax_range_valid, audit.TAX_RANGE_VALID_SQL),
    (audit.quantity_positive, audit.QUANTITY_POSITIVE_SQL),
    (audit.nation_region_valid, audit.NATION_REGION_VALID_SQL),
    (audit.sales_quantity_positive, audit.SALES_QUANTITY_POSITIVE_SQL),
    (audit.sales_price_below_list, audit.SALES_PRICE_BELOW_LIST_SQL),
    (audit.completeness_store_sales, audit.STORE_SALES_COMPLETENESS_SQL),
    (audit.column_profile_store_sales, audit.STORE_SALES_PROFILE_SQL),
    (audit.uniqueness_sales_line, audit.SALES_LINE_UNIQUENESS_SQL),
    (audit.uniqueness_lineitem, audit.LINEITEM_UNIQUENESS_SQL),
    (audit.orphan_counts_home, audit.HOME_ORPHANS_SQL),
    (audit.transitive_orphans, audit.CHAIN_SOUNDNESS_SQL),
    (audit.sales_quality_by_store, audit.STORE_QUALITY_SQL),
    (audit.documentation_ratio, audit.DOCUMENTATION_RATIO_SQL),
    (audit.rule_violations_by_day, audit.SALES_RULES_BY_DAY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    from tests.conftest import data_root
    data_dir = f"{data_root()}/{folder}"
    assert_same(job(spark, data_dir), duck(data_dir), sql)

"""Reports compared with their SQL statements, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from spokehouse.plans import reports as r
from tests.conftest import assert_same, rows_of, sql_rows

CASES = [
    (r.staff_leaderboard_by_store, r.STAFF_LEADERBOARD_BY_STORE_SQL),
    (r.customer_rfm, r.CUSTOMER_RFM_SQL),
    (r.customer_cohort_retention, r.CUSTOMER_COHORT_RETENTION_SQL),
    (r.store_running_sales, r.STORE_RUNNING_SALES_SQL),
    (r.brand_yoy_growth, r.BRAND_YOY_GROWTH_SQL),
    (r.category_mix_by_store, r.CATEGORY_MIX_BY_STORE_SQL),
    (r.sales_by_persian_month, r.SALES_BY_PERSIAN_MONTH_SQL),
    (r.stockout_sales, r.STOCKOUT_SALES_SQL),
    (r.discount_impact, r.DISCOUNT_IMPACT_SQL),
    (r.agg_product_sales, r.AGG_PRODUCT_SALES_SQL),
    (r.agg_staff_sales, r.AGG_STAFF_SALES_SQL),
    (r.order_line_amounts, r.ORDER_LINE_AMOUNTS_SQL),
    (r.order_edit_audit, r.ORDER_EDIT_AUDIT_SQL),
    (r.manager_team_sales, r.MANAGER_TEAM_SALES_SQL),
    (r.gift_card_activity, r.GIFT_CARD_ACTIVITY_SQL),
    (r.service_cost_by_type_month, r.SERVICE_COST_BY_TYPE_MONTH_SQL),
    (r.service_cost_outliers, r.SERVICE_COST_OUTLIERS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, job, sql, folder_name):
    from tests.conftest import data_dir
    folder = data_dir(folder_name)
    df = job(spark, folder)
    assert_same(rows_of(df), sql_rows(folder, sql, df.columns))

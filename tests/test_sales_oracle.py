"""Sales queries against their reference SQL, on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from cuadra.plans import sales, warehouse
from cuadra.plans import sales_sql as S
from table_comparison import assert_same_rows, data_dir, duck_for, rows_of_duck, rows_of_spark

CASES = [
    (sales.validate_strict, S.VALIDATE_STRICT_SQL),
    (sales.typed_sales, S.TYPED_SALES_SQL),
    (sales.dedupe_latest, S.DEDUPE_LATEST_SQL),
    (sales.sales_amounts, S.SALES_AMOUNTS_SQL),
    (sales.sales_kpis, S.SALES_KPIS_SQL),
    (sales.sales_kpis_distinct, S.SALES_KPIS_DISTINCT_SQL),
    (sales.period_bounds, S.PERIOD_BOUNDS_SQL),
    (sales.daily_sales, S.DAILY_SALES_SQL),
    (sales.daily_summary, S.DAILY_SUMMARY_SQL),
    (sales.daily_customers, S.DAILY_CUSTOMERS_SQL),
    (sales.product_revenue, S.PRODUCT_REVENUE_SQL),
    (sales.monthly_sales, S.MONTHLY_SALES_SQL),
    (sales.customer_average, S.CUSTOMER_AVERAGE_SQL),
    (sales.count_above_cap, S.COUNT_ABOVE_CAP_SQL),
    (sales.sales_profile, S.SALES_PROFILE_SQL),
    (sales.layer_counts, S.LAYER_COUNTS_SQL),
    (sales.file_counts, S.FILE_COUNTS_SQL),
    (sales.quarantine_rate, S.QUARANTINE_RATE_SQL),
    (sales.reason_counts, S.REASON_COUNTS_SQL),
    (sales.top_reasons, S.TOP_REASONS_SQL),
    (sales.top_products, S.TOP_PRODUCTS_SQL),
    (sales.top_products_units, S.TOP_PRODUCTS_UNITS_SQL),
    (sales.latest_days, S.LATEST_DAYS_SQL),
    (sales.batch_fingerprint, S.BATCH_FINGERPRINT_SQL),
    (sales.drop_manifest, S.DROP_MANIFEST_SQL),
    (sales.daily_vs_expected, S.DAILY_VS_EXPECTED_SQL),
    (sales.batch_quality_summary, S.BATCH_QUALITY_SUMMARY_SQL),
    (sales.parse_money, S.PARSE_MONEY_SQL),
    (sales.share_of_top, S.SHARE_OF_TOP_SQL),
    (sales.top_product_shares_after_cleaning, S.SHARE_OF_TOP_SQL),
    (sales.share_of_total, S.SHARE_OF_TOTAL_SQL),
    (sales.daily_extremes, S.DAILY_EXTREMES_SQL),
    (sales.weekly_product_movers, S.WEEKLY_PRODUCT_MOVERS_SQL),
    (sales.quarantine_trend, S.QUARANTINE_TREND_SQL),
    (sales.redelivered_files, S.REDELIVERED_FILES_SQL),
    (sales.month_close_changes, S.MONTH_CLOSE_CHANGES_SQL),
    (sales.sales_history_job, S.SALES_HISTORY_SQL),
    (warehouse.price_vs_list, S.PRICE_VS_LIST_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, query, sql):
    d = data_dir(folder)
    got = rows_of_spark(query(spark, d))
    want = rows_of_duck(duck_for(d), sql)
    assert_same_rows(got, want)

"""Jobs that process order payloads: JSON objects mapping order IDs to amounts."""

from tallyard.plans.orders.forecast import daily_total_forecast
from tallyard.plans.orders.intake import (
    order_lines,
    payload_lookback,
    payload_validation,
    scan_landing_folders,
)
from tallyard.plans.orders.ledger import order_ledger_upsert, order_restatements
from tallyard.plans.orders.repair import late_payload_repair, order_backfill
from tallyard.plans.orders.reports import (
    daily_order_report,
    grand_order_total,
    latest_day_order_run,
    order_table_daily_report,
    order_total_report,
)
from tallyard.plans.orders.trends import (
    approx_amount_quantiles,
    approx_distinct_orders,
    order_total_trends,
)

__all__ = [
    "approx_amount_quantiles",
    "approx_distinct_orders",
    "daily_order_report",
    "daily_total_forecast",
    "grand_order_total",
    "late_payload_repair",
    "latest_day_order_run",
    "order_backfill",
    "order_ledger_upsert",
    "order_lines",
    "order_restatements",
    "order_table_daily_report",
    "order_total_report",
    "order_total_trends",
    "payload_lookback",
    "payload_validation",
    "scan_landing_folders",
]

"""Column names and types shared by all tables."""

MONEY = "decimal(18,2)"

# Sentinel value for key columns that have been rolled up in an aggregate row.
AGGREGATED = "<aggregated>"

# A leaf is one department in one store.
LEAF_KEYS = ("state_id", "store_id", "cat_id", "dept_id")
ITEM_KEYS = ("item_id", "dept_id", "cat_id", "store_id", "state_id")
PRICE_KEYS = ("store_id", "item_id", "wm_yr_wk")

# Monthly totals, and the per-working-day rates used as forecast targets.
TOTALS = ("qty_sold", "sales_amount")
RATES = ("daily_sales", "daily_qty")

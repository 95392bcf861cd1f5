"""DuckDB reference queries for the hierarchy jobs."""

from tillcast.plans.shared_sql import LEAF_KEYS, label_aggregated_keys, series_ctes

NODE_RATES = f"WITH {series_ctes('dept_rates')} FROM nodes"

MEMBERSHIP = f"""
SELECT *, count(*) OVER (PARTITION BY node_state_id, node_store_id, node_cat_id, node_dept_id) AS node_leaves
FROM (SELECT *, if(level & 2 = 0, state_id, '<aggregated>') AS node_state_id,
             if(level & 1 = 0, store_id, '<aggregated>') AS node_store_id,
             if(level & 8 = 0, cat_id, '<aggregated>') AS node_cat_id,
             if(level & 4 = 0, dept_id, '<aggregated>') AS node_dept_id
      FROM (SELECT *, unnest([0, 1, 3, 4, 5, 7, 12, 13, 15]) AS level FROM (SELECT DISTINCT {LEAF_KEYS} FROM dept_rates)))"""

ITEM_NODE_TOTALS = f"""
SELECT ['item', 'dept', 'cat', 'all'][bit_count(products) + 1] AS product_level,
       ['store', 'state', 'all'][bit_count(places) + 1] AS geo_level,
       {label_aggregated_keys(f"{LEAF_KEYS}, item_id")}, month, qty_sold, sales_amount
FROM (SELECT grouping(cat_id, dept_id, item_id) AS products, grouping(state_id, store_id) AS places, {LEAF_KEYS}, item_id,
             month, coalesce(sum(qty_sold), 0)::BIGINT AS qty_sold,
             coalesce(sum(sales_amount), 0)::DECIMAL(18, 2) AS sales_amount
      FROM item_months WHERE month IS NOT NULL
      GROUP BY month, ROLLUP (cat_id, dept_id, item_id), ROLLUP (state_id, store_id))"""

NESTING_CONFLICTS = """
WITH pairs AS (
    SELECT 'item_dept' AS relation, item_id AS child_id, dept_id AS parent_id, month FROM item_months
    UNION ALL SELECT 'dept_cat', dept_id, cat_id, month FROM item_months
    UNION ALL SELECT 'store_state', store_id, state_id, month FROM item_months)
SELECT relation, child_id, parent_id, count(*) AS n_rows, min(month) AS first_month, max(month) AS last_month,
       row_number() OVER (PARTITION BY relation, child_id ORDER BY count(*) DESC, parent_id) = 1 AS is_main
FROM pairs GROUP BY relation, child_id, parent_id
QUALIFY count(*) OVER (PARTITION BY relation, child_id) > 1"""

CONCATENATED_KEY_AUDIT = """
SELECT store_id, dept_id, store_id || dept_id AS series_key, series_key[:4] AS split_store,
       series_key[5:] AS split_dept, split_store = store_id AND split_dept = dept_id AS round_trips,
       count(*) OVER (PARTITION BY series_key) AS pairs_sharing_key
FROM (SELECT DISTINCT store_id, dept_id FROM dept_rates)"""

"""DuckDB reference queries for the raw data ingestion jobs."""

from tillcast.plans.shared_sql import UNPIVOTED_UNITS, ITEM_KEYS, LEAF_KEYS, REVENUE

MONTHLY_FACTS = f"""
WITH {UNPIVOTED_UNITS}
SELECT {ITEM_KEYS}, month, coalesce(sum(qty_sold), 0)::BIGINT AS qty_sold, {REVENUE} AS sales_amount
FROM priced GROUP BY {ITEM_KEYS}, month"""

DAILY_FACTS = f"""
WITH {UNPIVOTED_UNITS}
SELECT id, {ITEM_KEYS}, d, date, qty_sold, sell_price, (qty_sold * sell_price)::DECIMAL(18, 2) AS sales_amount
FROM priced"""

INPUT_DEFECTS = f"""
WITH {UNPIVOTED_UNITS}
SELECT 'null_cell' AS check_name, count(*) AS violations FROM cells WHERE qty_sold IS NULL
UNION ALL SELECT 'negative_cell', count(*) FROM cells WHERE qty_sold < 0
UNION ALL SELECT 'unknown_label', count(DISTINCT d) FROM cells ANTI JOIN days USING (d)
UNION ALL SELECT 'calendar_gap', coalesce(max(date) - min(date) + 1 - count(DISTINCT date), 0) FROM days
UNION ALL SELECT 'repeated_price', (SELECT count(*) FROM sell_prices) - count(*) FROM prices
UNION ALL SELECT 'null_price', count(*) FROM prices WHERE sell_price IS NULL
UNION ALL SELECT 'nonpositive_price', count(*) FROM prices WHERE sell_price <= 0
UNION ALL SELECT 'unknown_week', count(*) FROM prices ANTI JOIN days USING (wm_yr_wk)
UNION ALL SELECT 'unlisted_item', count(*) FROM prices ANTI JOIN unit_sheet USING (store_id, item_id)
UNION ALL SELECT 'never_priced', count(*)
          FROM unit_sheet ANTI JOIN (FROM prices WHERE sell_price IS NOT NULL) USING (store_id, item_id)"""

UNPRICED_UNITS = f"""
WITH {UNPIVOTED_UNITS}
SELECT {LEAF_KEYS}, month, count(*) AS selling_cells, count(*) FILTER (sell_price IS NULL) AS unpriced_cells,
       sum(qty_sold)::BIGINT AS units, (sum(qty_sold) FILTER (sell_price IS NULL))::BIGINT AS unpriced_units,
       count(DISTINCT item_id) FILTER (sell_price IS NULL) AS unpriced_items
FROM priced WHERE qty_sold <> 0 AND month IS NOT NULL GROUP BY ALL HAVING unpriced_cells > 0"""

MONTH_COVERAGE = f"""
WITH {UNPIVOTED_UNITS}
SELECT store_id, month, day(last_day(month))::INT AS days_in_month, count(DISTINCT d)::INT AS days_in_sheet,
       (count(DISTINCT d) FILTER (qty_sold IS NOT NULL))::INT AS days_reported,
       (count(DISTINCT d) FILTER (qty_sold > 0))::INT AS days_selling, days_reported = days_in_month AS is_complete
FROM cells JOIN days USING (d) GROUP BY store_id, month"""

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'

_UPLOADS_CTE = f"""
content AS (
    SELECT *, regexp_replace(if(line_no = 1, regexp_replace(line, '^' || chr(65279), ''), line),
                             chr(13) || '$', '') AS text
    FROM upload_lines),
split AS (
    SELECT file_id, kind, line_no, text,
           CASE WHEN regexp_full_match(text || ',', '({_CSV_FIELD_PATTERN},)*') THEN [
               trim(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), ' ')
               FOR field IN regexp_extract_all(text || ',', '{_CSV_FIELD_PATTERN},', 1)] END AS raw
    FROM content),
uploads AS (
    SELECT file_id, kind, line_no, header, [nullif(nullif(field, ''), 'NA') FOR field IN raw] AS fields,
           coalesce(len(raw) = len(header), false) AS is_shaped
    FROM split JOIN (SELECT file_id, raw AS header FROM split WHERE line_no = 1) USING (file_id)
    WHERE line_no > 1 AND text <> '')"""

PRICE_LINES = rf"""
WITH {_UPLOADS_CTE},
judged AS (
    SELECT file_id, line_no,
           fields[list_position(header, 'store_id')] AS store, fields[list_position(header, 'item_id')] AS item,
           fields[list_position(header, 'wm_yr_wk')] AS week, fields[list_position(header, 'sell_price')] AS price,
           CASE WHEN NOT is_shaped OR NOT list_has_all(header, ['store_id', 'item_id', 'wm_yr_wk', 'sell_price'])
                THEN 'bad_shape'
                WHEN NOT regexp_full_match(week, '[0-9]{{1,9}}')
                  OR NOT regexp_full_match(price, '-?[0-9]{{1,16}}(\.[0-9]{{1,2}})?') THEN 'bad_value'
                WHEN store IS NULL OR item IS NULL OR week IS NULL THEN 'missing_key'
                ELSE 'ok' END AS status
    FROM uploads WHERE kind = 'prices')
SELECT file_id, line_no, if(status = 'ok', store, NULL) AS store_id, if(status = 'ok', item, NULL) AS item_id,
       if(status = 'ok', week, NULL)::BIGINT AS wm_yr_wk, if(status = 'ok', price, NULL)::DECIMAL(18, 2) AS sell_price,
       status
FROM judged"""

UPLOADED_UNITS = f"""
WITH {_UPLOADS_CTE},
accepted AS MATERIALIZED (
    FROM uploads
    WHERE kind = 'units' AND is_shaped AND list_count(fields[2:6]) = 5
      AND len([field FOR field IN fields[7:] IF NOT regexp_full_match(field, '-?[0-9]{{1,9}}')]) = 0)
SELECT file_id, line_no, fields[2] AS item_id, fields[3] AS dept_id, fields[4] AS cat_id, fields[5] AS store_id,
       fields[6] AS state_id, unnest(header[7:]) AS d, unnest(fields[7:])::INT AS qty_sold
FROM accepted"""

"""Independent SQL statements of what the jobs compute, for checking them.

Each constant is one DuckDB statement over the raw extracts registered as views
under their own names (``till_lines``, ``shop_sites``, ...).  The statements
restate the rules of each job in plain SQL, so a test can compare the Spark
result with them row for row.  Shared steps are common table expressions.
"""

from __future__ import annotations

_STORES = """
stores_conf AS (
  SELECT DISTINCT store_id::BIGINT AS store_id, store_name, city AS location, country AS region,
         CAST(num_employees AS VARCHAR) AS size, zip_code AS opening_date
  FROM shop_sites),
stores_lab AS (
  SELECT *, count(*) OVER (PARTITION BY store_id) AS versions,
         CASE WHEN length(store_name) > 100 THEN 'store_name'
              WHEN length(location) > 100 THEN 'location'
              WHEN length(region) > 50 THEN 'region'
              WHEN length(size) > 20 THEN 'size'
              WHEN length(opening_date) > 20 THEN 'opening_date' END AS too_long
  FROM stores_conf),
stores AS (
  SELECT store_id, store_name, location, region, size, opening_date
  FROM stores_lab WHERE store_id IS NOT NULL AND versions = 1 AND too_long IS NULL)"""

_PRODUCTS = """
products_conf AS (
  SELECT DISTINCT product_id::BIGINT AS product_id, description_en AS product_name, category,
         production_cost AS price, temperature_sensitivity, rainfall_sensitivity
  FROM product_catalog),
products_lab AS (
  SELECT *, count(*) OVER (PARTITION BY product_id) AS versions,
         CASE WHEN length(product_name) > 100 THEN 'product_name'
              WHEN length(category) > 50 THEN 'category'
              WHEN length(temperature_sensitivity) > 20 THEN 'temperature_sensitivity'
              WHEN length(rainfall_sensitivity) > 20 THEN 'rainfall_sensitivity' END AS too_long
  FROM products_conf),
products AS (
  SELECT product_id, product_name, category, price, temperature_sensitivity, rainfall_sensitivity
  FROM products_lab WHERE product_id IS NOT NULL AND versions = 1 AND too_long IS NULL)"""

_MERGED = """
merged AS (
  SELECT invoice_id AS transaction_id, sale_time, store_id::BIGINT AS store_id,
         product_id::BIGINT AS product_id, customer_id::BIGINT AS customer_id,
         coalesce(sum(quantity), 0)::BIGINT AS quantity,
         coalesce(sum(line_total::DECIMAL(18,2)), 0)::DECIMAL(18,2) AS total_amount,
         count(*) AS line_count
  FROM till_lines
  WHERE invoice_id IS NOT NULL AND sale_time IS NOT NULL AND store_id IS NOT NULL
    AND product_id IS NOT NULL AND customer_id IS NOT NULL
  GROUP BY invoice_id, sale_time, store_id, product_id, customer_id),
merged_ts AS (
  SELECT *, CASE WHEN regexp_full_match(sale_time,
                     '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
                 THEN try_strptime(CASE WHEN length(sale_time) = 10 THEN sale_time || ' 00:00:00'
                                        ELSE replace(sale_time, 'T', ' ') END,
                                   '%Y-%m-%d %H:%M:%S') END AS sale_ts
  FROM merged),
labelled AS (
  SELECT m.*, CASE WHEN m.sale_ts IS NULL THEN 'bad date'
                   WHEN s.store_id IS NULL THEN 'unknown store'
                   WHEN p.product_id IS NULL THEN 'unknown product' END AS reason
  FROM merged_ts m
  LEFT JOIN (SELECT store_id FROM stores) s ON m.store_id = s.store_id
  LEFT JOIN (SELECT product_id FROM products) p ON m.product_id = p.product_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id, product_id
                               ORDER BY sale_time, store_id, customer_id) AS rn
  FROM labelled WHERE reason IS NULL),
transactions AS (
  SELECT transaction_id, CAST(sale_ts AS DATE) AS date, store_id, product_id, quantity,
         total_amount, customer_id
  FROM ranked WHERE rn = 1)"""

_WEATHER = """
latest_ok AS (
  SELECT city, request_date, body FROM weather_responses WHERE status = 200
  QUALIFY row_number() OVER (PARTITION BY city, request_date
                             ORDER BY fetched_at DESC, response_id DESC) = 1),
weather AS (
  SELECT w.request_date AS date, w.city, l.region,
    CASE WHEN json_valid(w.body) THEN
      TRY_CAST(json_extract_string(w.body, '$.daily.temperature_2m_max[0]') AS DOUBLE) END
      AS temperature_max,
    CASE WHEN json_valid(w.body) THEN
      TRY_CAST(json_extract_string(w.body, '$.daily.temperature_2m_min[0]') AS DOUBLE) END
      AS temperature_min,
    CASE WHEN json_valid(w.body) THEN
      TRY_CAST(json_extract_string(w.body, '$.daily.rain_sum[0]') AS DOUBLE) END AS rain_sum,
    CASE WHEN json_valid(w.body) THEN
      TRY_CAST(json_extract_string(w.body, '$.daily.precipitation_hours[0]') AS DOUBLE) END
      AS precipitation_hours
  FROM latest_ok w LEFT JOIN city_locations l ON w.city = l.city)"""

_FACT = """
daily AS (
  SELECT date, store_id, product_id, sum(quantity)::BIGINT AS quantity,
         sum(total_amount)::DECIMAL(18,2) AS total_sales
  FROM transactions GROUP BY date, store_id, product_id),
fact AS (
  SELECT d.date, d.store_id, s.location, s.region, s.size AS store_size, d.product_id,
         p.product_name, p.category, d.quantity, d.total_sales, w.temperature_max,
         w.temperature_min, w.rain_sum, w.precipitation_hours,
         CASE WHEN w.city IS NULL THEN NULL WHEN w.rain_sum > 0 THEN TRUE ELSE FALSE END
           AS is_rainy
  FROM daily d JOIN stores s ON d.store_id = s.store_id
  JOIN products p ON d.product_id = p.product_id
  LEFT JOIN weather w ON w.date = d.date AND w.city = s.location)"""

def _bands(t: str) -> str:
    """Right-closed temperature bins with ``Unknown`` for a null temperature."""
    return (
        f"CASE WHEN {t} IS NULL THEN 'Unknown' WHEN {t} > 0 AND {t} <= 25 THEN 'Cool (< 25°C)' "
        f"WHEN {t} > 25 AND {t} <= 30 THEN 'Moderate (25-30°C)' "
        f"WHEN {t} > 30 AND {t} <= 100 THEN 'Hot (> 30°C)' END"
    )


_REGIONS = """
region_daily AS (
  SELECT region, date, sum(total_sales)::DECIMAL(18,2) AS daily_sales,
         avg(temperature_max) AS avg_max_temp, avg(temperature_min) AS avg_min_temp,
         avg(rain_sum) AS avg_rain, bool_or(is_rainy) AS had_rain
  FROM fact GROUP BY region, date),
region_summary AS (
  SELECT region, had_rain, sum(daily_sales)::DOUBLE / count(*) AS average_daily_sales,
         sum(daily_sales)::DECIMAL(18,2) AS total_sales, count(*) AS number_of_days
  FROM region_daily WHERE region IS NOT NULL AND had_rain IS NOT NULL
  GROUP BY region, had_rain),
region_pivot AS (
  SELECT region, max(CASE WHEN NOT had_rain THEN average_daily_sales END) AS dry,
         max(CASE WHEN had_rain THEN average_daily_sales END) AS rainy
  FROM region_summary GROUP BY region),
region_impact AS (
  SELECT region,
    CASE WHEN dry <> 0 AND rainy IS NOT NULL THEN
      'Sales ' || CASE WHEN (rainy - dry) / dry * 100 > 0 THEN 'increase' ELSE 'decrease' END
      || ' by ' || printf('%.2f', floor(abs((rainy - dry) / dry * 100) * 100 + 0.5) / 100)
      || '% on rainy days'
    ELSE 'Insufficient data to determine rain impact' END AS impact,
    CASE WHEN dry <> 0 AND rainy IS NOT NULL THEN dry END AS average_sales_no_rain,
    CASE WHEN dry <> 0 AND rainy IS NOT NULL THEN rainy END AS average_sales_with_rain,
    CASE WHEN dry <> 0 AND rainy IS NOT NULL THEN (rainy - dry) / dry * 100 END
      AS sales_change_pct,
    CASE WHEN dry <> 0 AND rainy IS NOT NULL THEN NULL
         ELSE 'Missing data for either rainy or non-rainy conditions' END AS note
  FROM region_pivot)"""

_PRODUCT_DAILY = """
product_daily AS (
  SELECT f.product_id, p.product_name, p.category, p.temperature_sensitivity,
         p.rainfall_sensitivity, f.date, f.is_rainy, f.temperature_max,
         sum(f.quantity)::BIGINT AS total_quantity, sum(f.total_sales)::DECIMAL(18,2) AS total_sales
  FROM fact f JOIN products p ON f.product_id = p.product_id
  GROUP BY f.product_id, p.product_name, p.category, p.temperature_sensitivity,
           p.rainfall_sensitivity, f.date, f.is_rainy, f.temperature_max),
band_means AS (
  SELECT product_name, temperature_range, sum(total_sales)::DOUBLE / count(*) AS avg_sales
  FROM (SELECT *, """ + _bands("temperature_max") + """ AS temperature_range
        FROM product_daily WHERE temperature_sensitivity = 'High') b
  WHERE temperature_range IS NOT NULL AND product_name IS NOT NULL
  GROUP BY product_name, temperature_range),
rain_means AS (
  SELECT product_name, is_rainy, sum(total_sales)::DOUBLE / count(*) AS avg_sales
  FROM product_daily
  WHERE rainfall_sensitivity = 'High' AND product_name IS NOT NULL AND is_rainy IS NOT NULL
  GROUP BY product_name, is_rainy),
spread AS (
  SELECT product_name, max(avg_sales) - min(avg_sales) AS max_diff FROM band_means
  WHERE (SELECT count(DISTINCT temperature_range) FROM band_means) >= 2
  GROUP BY product_name),
top_products AS (
  SELECT row_number() OVER (ORDER BY max_diff DESC, product_name) AS position, product_name, max_diff
  FROM spread ORDER BY max_diff DESC, product_name LIMIT 5),
temp_ext AS (
  SELECT t.position, t.product_name,
         arg_min(b.temperature_range, (-b.avg_sales, b.temperature_range)) AS best_temperature,
         arg_min(b.temperature_range, (b.avg_sales, b.temperature_range)) AS worst_temperature,
         max(b.avg_sales) AS best, min(b.avg_sales) AS worst
  FROM top_products t JOIN band_means b ON t.product_name = b.product_name
  GROUP BY t.position, t.product_name),
temperature_findings AS (
  SELECT row_number() OVER (ORDER BY position)::INTEGER AS position, product_name AS product,
         best_temperature, worst_temperature, (best - worst) / worst * 100 AS sales_difference_pct,
         printf('%.2f', floor(abs((best - worst) / worst * 100) * 100 + 0.5) / 100) || '%'
           AS sales_difference_percentage
  FROM temp_ext WHERE worst > 0),
rain_pivot AS (
  SELECT product_name, max(CASE WHEN NOT is_rainy THEN avg_sales END) AS dry,
         max(CASE WHEN is_rainy THEN avg_sales END) AS rainy
  FROM rain_means GROUP BY product_name),
rain_findings AS (
  SELECT row_number() OVER (ORDER BY product_name)::INTEGER AS position, product_name AS product,
         CASE WHEN (rainy - dry) / dry * 100 > 0 THEN 'rainy days' ELSE 'non-rainy days' END
           AS performs_better_on,
         abs((rainy - dry) / dry * 100) AS sales_difference_pct,
         printf('%.2f', floor(abs((rainy - dry) / dry * 100) * 100 + 0.5) / 100) || '%'
           AS sales_difference_percentage
  FROM rain_pivot WHERE dry > 0 AND rainy IS NOT NULL AND abs((rainy - dry) / dry * 100) > 10)"""

_STORE_DAILY = """
store_daily AS (
  SELECT store_id, location, region, store_size, date, is_rainy, temperature_max,
         sum(total_sales)::DECIMAL(18,2) AS daily_sales, sum(quantity)::BIGINT AS daily_units
  FROM fact GROUP BY store_id, location, region, store_size, date, is_rainy, temperature_max),
size_summary AS (
  SELECT store_size, is_rainy, sum(daily_sales)::DOUBLE / count(*) AS average_daily_sales,
         sum(daily_sales)::DECIMAL(18,2) AS total_sales, count(*) AS store_days,
         sum(daily_units)::DOUBLE / count(*) AS average_daily_units,
         sum(daily_units)::BIGINT AS total_units
  FROM store_daily WHERE store_size IS NOT NULL AND is_rainy IS NOT NULL
  GROUP BY store_size, is_rainy),
size_bands AS (
  SELECT store_size, temperature_range, sum(daily_sales)::DOUBLE / count(*) AS avg_sales
  FROM (SELECT *, CASE WHEN temperature_max > 0 AND temperature_max <= 25 THEN 'Cool (< 25°C)'
                       WHEN temperature_max > 25 AND temperature_max <= 30 THEN 'Moderate (25-30°C)'
                       WHEN temperature_max > 30 AND temperature_max <= 100 THEN 'Hot (> 30°C)'
                  END AS temperature_range FROM store_daily) s
  WHERE store_size IS NOT NULL AND temperature_range IS NOT NULL
  GROUP BY store_size, temperature_range),
size_pivot AS (
  SELECT store_size, max(CASE WHEN NOT is_rainy THEN average_daily_sales END) AS dry,
         max(CASE WHEN is_rainy THEN average_daily_sales END) AS rainy
  FROM size_summary GROUP BY store_size),
size_impact AS (
  SELECT store_size,
    CASE WHEN dry <> 0 AND rainy IS NOT NULL THEN
      'Sales ' || CASE WHEN (rainy - dry) / dry * 100 > 0 THEN 'increase' ELSE 'decrease' END
      || ' by ' || printf('%.2f', floor(abs((rainy - dry) / dry * 100) * 100 + 0.5) / 100)
      || '% on rainy days'
    ELSE 'Insufficient data to determine rain impact' END AS rainy_days_impact,
    CASE WHEN dry <> 0 AND rainy IS NOT NULL THEN dry END AS average_sales_no_rain,
    CASE WHEN dry <> 0 AND rainy IS NOT NULL THEN rainy END AS average_sales_with_rain,
    CASE WHEN dry <> 0 AND rainy IS NOT NULL THEN (rainy - dry) / dry * 100 END
      AS sales_change_pct,
    CASE WHEN dry <> 0 AND rainy IS NOT NULL THEN NULL
         ELSE 'Missing data for either rainy or non-rainy conditions' END AS note
  FROM size_pivot),
size_extremes AS (
  SELECT store_size,
    arg_min(temperature_range, (-avg_sales, CASE temperature_range WHEN 'Cool (< 25°C)' THEN 0
            WHEN 'Moderate (25-30°C)' THEN 1 ELSE 2 END)) AS best_temperature_range,
    arg_min(temperature_range, (avg_sales, CASE temperature_range WHEN 'Cool (< 25°C)' THEN 0
            WHEN 'Moderate (25-30°C)' THEN 1 ELSE 2 END)) AS worst_temperature_range
  FROM size_bands GROUP BY store_size),
size_findings AS (
  SELECT i.*, e.best_temperature_range, e.worst_temperature_range
  FROM size_impact i LEFT JOIN size_extremes e ON i.store_size = e.store_size)"""

_BASE = "WITH" + ",".join([_STORES, _PRODUCTS, _MERGED, _WEATHER, _FACT])
_ALL = _BASE + "," + ",".join([_REGIONS, _PRODUCT_DAILY, _STORE_DAILY])


def _with(select: str) -> str:
    """``select`` over the shared tables; it may start with a comma and tables of its own."""
    return _ALL + "\n" + select


STORES_LOAD = _with("SELECT * FROM stores")
PRODUCTS_LOAD = _with("SELECT * FROM products")
INVOICE_LINE_MERGE = _with("SELECT * FROM merged")
TRANSACTIONS_LOAD = _with("SELECT * FROM transactions")
ORPHAN_TRANSACTIONS = _with(
    "SELECT transaction_id, sale_time, store_id, product_id, customer_id, quantity, total_amount,"
    " reason FROM labelled WHERE reason IN ('unknown store', 'unknown product')"
)
WEATHER_COLLECT_DAILY = _with("SELECT * FROM weather")
WEATHER_BY_STORE = _with("""
SELECT w.date, s.store_id, w.city, w.temperature_max, w.temperature_min, w.rain_sum,
       w.precipitation_hours, coalesce(w.rain_sum > 0, FALSE) AS is_rainy
FROM weather w JOIN stores s ON w.city = s.location""")
DAILY_STORE_PRODUCT_SALES = _with("SELECT * FROM daily")
SALES_WEATHER_FACT = _with("SELECT * FROM fact")
SALES_BY_REGION_WEATHER = _with("""
SELECT region, is_rainy, sum(total_sales)::DECIMAL(18,2) AS total_sales,
       sum(total_sales)::DOUBLE / count(*) AS avg_sales
FROM fact GROUP BY region, is_rainy""")
PRODUCT_SALES_BY_TEMPERATURE = _with("""
SELECT category, product_name,
       CASE WHEN temperature_max < 25 THEN 'Cool (< 25°C)'
            WHEN temperature_max BETWEEN 25 AND 30 THEN 'Moderate (25-30°C)'
            ELSE 'Hot (> 30°C)' END AS temperature_range,
       sum(total_sales)::DECIMAL(18,2) AS total_sales, sum(quantity)::BIGINT AS total_quantity
FROM fact GROUP BY ALL""")
STORE_SALES_BY_SIZE_WEATHER = _with("""
SELECT store_size, is_rainy, sum(total_sales)::DECIMAL(18,2) AS total_sales,
       count(DISTINCT date) AS number_of_days,
       sum(total_sales)::DOUBLE / count(DISTINCT date) AS avg_daily_sales
FROM fact GROUP BY store_size, is_rainy""")
REGION_DAILY_SALES = _with("SELECT * FROM region_daily")
REGION_RAIN_SUMMARY = _with("SELECT * FROM region_summary")
REGION_RAIN_IMPACT = _with("SELECT * FROM region_impact")
PRODUCT_DAILY_SALES = _with("SELECT * FROM product_daily")
PRODUCT_BAND_MEANS = _with("SELECT * FROM band_means")
PRODUCT_RAIN_MEANS = _with("SELECT * FROM rain_means")
PRODUCT_TEMPERATURE_SPREAD = _with("SELECT * FROM spread")
TOP_TEMPERATURE_PRODUCTS = _with(
    "SELECT position::INTEGER AS position, product_name, max_diff FROM top_products"
)
TOP_PRODUCT_BAND_SALES = _with(
    "SELECT * FROM band_means WHERE product_name IN (SELECT product_name FROM top_products)"
)
PRODUCT_TEMPERATURE_FINDINGS = _with("SELECT * FROM temperature_findings")
PRODUCT_RAIN_FINDINGS = _with("SELECT * FROM rain_findings")
PRODUCT_TEMPERATURE_SUMMARY = _with("""
SELECT product_name, category, temperature_sensitivity, temperature_range,
       sum(total_quantity)::DOUBLE / count(*) AS average_daily_quantity,
       sum(total_quantity)::BIGINT AS total_quantity,
       sum(total_sales)::DOUBLE / count(*) AS average_daily_sales,
       sum(total_sales)::DECIMAL(18,2) AS total_sales
FROM (SELECT *, """ + _bands("temperature_max") + """ AS temperature_range FROM product_daily) d
WHERE temperature_range IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
  AND temperature_sensitivity IS NOT NULL
GROUP BY product_name, category, temperature_sensitivity, temperature_range""")
PRODUCT_RAIN_SUMMARY = _with("""
SELECT product_name, category, rainfall_sensitivity, is_rainy,
       sum(total_quantity)::DOUBLE / count(*) AS average_daily_quantity,
       sum(total_quantity)::BIGINT AS total_quantity,
       sum(total_sales)::DOUBLE / count(*) AS average_daily_sales,
       sum(total_sales)::DECIMAL(18,2) AS total_sales
FROM product_daily
WHERE product_name IS NOT NULL AND category IS NOT NULL AND rainfall_sensitivity IS NOT NULL
  AND is_rainy IS NOT NULL
GROUP BY product_name, category, rainfall_sensitivity, is_rainy""")
PRODUCT_SENSITIVITY_INSIGHTS = _with("""
SELECT 'temperature' AS list, position, product, best_temperature, worst_temperature,
       NULL::VARCHAR AS performs_better_on, sales_difference_pct, sales_difference_percentage
FROM temperature_findings
UNION ALL
SELECT 'rainfall', position, product, NULL, NULL, performs_better_on, sales_difference_pct,
       sales_difference_percentage
FROM rain_findings""")
STORE_DAILY_SALES = _with("SELECT * FROM store_daily")
SIZE_RAIN_SUMMARY = _with("SELECT * FROM size_summary")
SIZE_BAND_MEANS = _with("SELECT * FROM size_bands")
SIZE_RAIN_IMPACT = _with("SELECT * FROM size_impact")
SIZE_TEMPERATURE_EXTREMES = _with("SELECT * FROM size_extremes")
STORE_SIZE_FINDINGS = _with("SELECT * FROM size_findings")
RAIN_IMPACT_BY_COUNTRY_CATEGORY = _with("""
SELECT region, category, count(*) FILTER (WHERE NOT had_rain) AS dry_days,
       count(*) FILTER (WHERE had_rain) AS rainy_days,
       sum(sales) FILTER (WHERE NOT had_rain)::DOUBLE / count(*) FILTER (WHERE NOT had_rain)
         AS average_sales_no_rain,
       sum(sales) FILTER (WHERE had_rain)::DOUBLE / count(*) FILTER (WHERE had_rain)
         AS average_sales_with_rain,
       CASE WHEN count(*) FILTER (WHERE NOT had_rain) > 0 AND count(*) FILTER (WHERE had_rain) > 0
             AND sum(sales) FILTER (WHERE NOT had_rain) <> 0 THEN
         (sum(sales) FILTER (WHERE had_rain)::DOUBLE / count(*) FILTER (WHERE had_rain)
          - sum(sales) FILTER (WHERE NOT had_rain)::DOUBLE / count(*) FILTER (WHERE NOT had_rain))
         / (sum(sales) FILTER (WHERE NOT had_rain)::DOUBLE / count(*) FILTER (WHERE NOT had_rain))
         * 100 END AS sales_change_pct
FROM (SELECT region, category, date, sum(total_sales) AS sales, bool_or(is_rainy) AS had_rain
      FROM fact WHERE region IS NOT NULL AND category IS NOT NULL
      GROUP BY region, category, date) d
WHERE had_rain IS NOT NULL
GROUP BY region, category""")
STORE_RAIN_IMPACT = _with("""
SELECT store_id, location, store_size, count(*) FILTER (WHERE NOT is_rainy) AS dry_days,
       count(*) FILTER (WHERE is_rainy) AS rainy_days,
       sum(daily_sales) FILTER (WHERE NOT is_rainy)::DOUBLE / count(*) FILTER (WHERE NOT is_rainy)
         AS average_sales_no_rain,
       sum(daily_sales) FILTER (WHERE is_rainy)::DOUBLE / count(*) FILTER (WHERE is_rainy)
         AS average_sales_with_rain,
       CASE WHEN count(*) FILTER (WHERE NOT is_rainy) > 0 AND count(*) FILTER (WHERE is_rainy) > 0
             AND sum(daily_sales) FILTER (WHERE NOT is_rainy) <> 0 THEN
         (sum(daily_sales) FILTER (WHERE is_rainy)::DOUBLE / count(*) FILTER (WHERE is_rainy)
          - sum(daily_sales) FILTER (WHERE NOT is_rainy)::DOUBLE
            / count(*) FILTER (WHERE NOT is_rainy))
         / (sum(daily_sales) FILTER (WHERE NOT is_rainy)::DOUBLE
            / count(*) FILTER (WHERE NOT is_rainy)) * 100 END AS sales_change_pct
FROM store_daily WHERE is_rainy IS NOT NULL
GROUP BY store_id, location, store_size""")
WEATHER_COVERAGE_PROFILE = _with("""
SELECT count(*) AS rows, count(DISTINCT region) AS regions, count(DISTINCT is_rainy) AS rain_flags,
       count(*) FILTER (WHERE temperature_max IS NULL) AS null_temperature,
       avg(temperature_max) AS mean, stddev_samp(temperature_max) AS stddev,
       min(temperature_max) AS min,
       quantile_cont(temperature_max, 0.25) AS p25, quantile_cont(temperature_max, 0.5) AS p50,
       quantile_cont(temperature_max, 0.75) AS p75, max(temperature_max) AS max
FROM fact""")
FINDINGS_DIGEST_TODAY = _with("""
SELECT 'regional_findings' AS section,
       row_number() OVER (ORDER BY region)::INTEGER AS position, region AS subject, impact,
       NULL::VARCHAR AS best_temperature, NULL::VARCHAR AS worst_temperature,
       NULL::VARCHAR AS sales_difference_percentage, average_sales_no_rain,
       average_sales_with_rain, note, strftime(current_date, '%Y-%m-%d') AS date_generated
FROM region_impact
UNION ALL
SELECT 'temperature_sensitive_products', position, product, NULL, best_temperature,
       worst_temperature, sales_difference_percentage, NULL, NULL, NULL,
       strftime(current_date, '%Y-%m-%d')
FROM temperature_findings WHERE position <= 3
UNION ALL
SELECT 'rainfall_sensitive_products', position, product, performs_better_on, NULL, NULL,
       sales_difference_percentage, NULL, NULL, NULL, strftime(current_date, '%Y-%m-%d')
FROM rain_findings WHERE position <= 3
UNION ALL
SELECT 'store_size_findings', row_number() OVER (ORDER BY store_size)::INTEGER, store_size,
       rainy_days_impact, best_temperature_range, worst_temperature_range, NULL,
       average_sales_no_rain, average_sales_with_rain, note, strftime(current_date, '%Y-%m-%d')
FROM size_findings""")
DIMENSION_VIOLATIONS = "WITH" + ",".join([_STORES, _PRODUCTS]) + """
SELECT 'stores' AS source, store_id AS id, 'duplicate key' AS reason, NULL::VARCHAR AS field,
       store_name AS name FROM stores_lab WHERE versions > 1
UNION ALL
SELECT 'stores', store_id, 'too long',
       CASE too_long WHEN 'location' THEN 'city' WHEN 'region' THEN 'country'
            WHEN 'size' THEN 'num_employees' WHEN 'opening_date' THEN 'zip_code'
            ELSE too_long END, store_name
FROM stores_lab WHERE too_long IS NOT NULL
UNION ALL
SELECT 'products', product_id, 'duplicate key', NULL, product_name FROM products_lab
WHERE versions > 1
UNION ALL
SELECT 'products', product_id, 'too long',
       CASE too_long WHEN 'product_name' THEN 'description_en' ELSE too_long END, product_name
FROM products_lab WHERE too_long IS NOT NULL"""

_NORM = "lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"

UNMATCHED_SALES_DIAGNOSIS = _with("""
SELECT u.store_id, u.location, u.unmatched_rows, u.unmatched_sales,
       CASE WHEN u.location IS NULL THEN 'no city'
            WHEN NOT EXISTS (SELECT 1 FROM weather w WHERE w.city = u.location)
                 AND EXISTS (SELECT 1 FROM weather w
                             WHERE """ + _NORM.format(c="w.city") + " = "
                             + _NORM.format(c="u.location") + """) THEN 'near match'
            WHEN NOT EXISTS (SELECT 1 FROM weather w WHERE w.city = u.location) THEN 'unknown city'
            ELSE 'missing days' END AS reason
FROM (SELECT store_id, location, count(*) AS unmatched_rows,
             sum(total_sales)::DECIMAL(18,2) AS unmatched_sales
      FROM fact WHERE is_rainy IS NULL GROUP BY store_id, location) u""")
STORE_CITY_MATCH_AUDIT = _with("""
SELECT s.store_id, s.location,
       (SELECT min(l.city) FROM city_locations l
        WHERE """ + _NORM.format(c="l.city") + " = " + _NORM.format(c="s.location") + """)
         AS suggested_city,
       CASE WHEN s.location IS NULL THEN 'no city'
            WHEN (SELECT min(l.city) FROM city_locations l
                  WHERE """ + _NORM.format(c="l.city") + " = " + _NORM.format(c="s.location")
                  + """) IS NOT NULL THEN 'case or spaces'
            ELSE 'unknown city' END AS reason
FROM stores s
WHERE s.location IS NULL OR s.location NOT IN (SELECT city FROM city_locations)""")
WEATHER_COVERAGE_GAPS = _with("""
SELECT p.city, p.date,
       CASE WHEN f.ok IS NULL THEN 'not fetched' WHEN NOT f.ok THEN 'failed'
            WHEN w.temperature_max IS NULL AND w.temperature_min IS NULL AND w.rain_sum IS NULL
                 AND w.precipitation_hours IS NULL THEN 'empty' END AS reason
FROM (SELECT city, CAST(d AS DATE) AS date FROM city_locations,
             generate_series(DATE '2024-01-01', DATE '2025-06-30', INTERVAL 1 DAY) g(d)) p
LEFT JOIN (SELECT city, request_date, bool_or(status = 200) AS ok FROM weather_responses
           GROUP BY city, request_date) f ON f.city = p.city AND f.request_date = p.date
LEFT JOIN weather w ON w.city = p.city AND w.date = p.date
WHERE f.ok IS NULL OR NOT f.ok OR (w.temperature_max IS NULL AND w.temperature_min IS NULL
      AND w.rain_sum IS NULL AND w.precipitation_hours IS NULL)""")
WEATHER_FETCH_QUALITY = """
SELECT city, sum(n)::BIGINT AS responses, sum(ok)::BIGINT AS successes,
       (sum(n) - sum(ok))::BIGINT AS failures, count(*) AS days_requested,
       count(*) FILTER (WHERE ok > 0) AS days_with_success,
       count(*) FILTER (WHERE ok >= 2) AS refetched_days,
       city IN (SELECT city FROM city_locations) AS known_location
FROM (SELECT city, request_date, count(*) AS n, count(*) FILTER (WHERE status = 200) AS ok
      FROM weather_responses GROUP BY city, request_date) d
GROUP BY city"""
LOAD_RECONCILIATION = _with("""
SELECT 'raw' AS stage, count(*) AS rows, coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(line_total::DECIMAL(18,2)), 0)::DECIMAL(18,2) AS sales FROM till_lines
UNION ALL
SELECT 'null key', count(*), coalesce(sum(quantity), 0)::BIGINT,
       coalesce(sum(line_total::DECIMAL(18,2)), 0)::DECIMAL(18,2) FROM till_lines
WHERE invoice_id IS NULL OR sale_time IS NULL OR store_id IS NULL OR product_id IS NULL
   OR customer_id IS NULL
UNION ALL
SELECT 'merged', count(*), coalesce(sum(quantity), 0)::BIGINT,
       coalesce(sum(total_amount), 0)::DECIMAL(18,2) FROM merged
UNION ALL
SELECT r.reason, count(l.reason), coalesce(sum(l.quantity), 0)::BIGINT,
       coalesce(sum(l.total_amount), 0)::DECIMAL(18,2)
FROM (VALUES ('bad date'), ('unknown store'), ('unknown product')) r(reason)
LEFT JOIN labelled l ON l.reason = r.reason GROUP BY r.reason
UNION ALL
SELECT 'duplicate', count(*), coalesce(sum(quantity), 0)::BIGINT,
       coalesce(sum(total_amount), 0)::DECIMAL(18,2) FROM ranked WHERE rn > 1
UNION ALL
SELECT 'accepted', count(*), coalesce(sum(quantity), 0)::BIGINT,
       coalesce(sum(total_amount), 0)::DECIMAL(18,2) FROM transactions
UNION ALL
SELECT 'fact', count(*), coalesce(sum(quantity), 0)::BIGINT,
       coalesce(sum(total_sales), 0)::DECIMAL(18,2) FROM fact""")
SENSITIVITY_LABEL_AUDIT = _with("""
SELECT product_id, label, value,
       coalesce(""" + _NORM.format(c="value") + """ IN ('high', 'medium', 'low'), FALSE)
         AS near_valid
FROM (SELECT product_id, 'temperature_sensitivity' AS label, temperature_sensitivity AS value
      FROM products
      UNION ALL
      SELECT product_id, 'rainfall_sensitivity', rainfall_sensitivity FROM products) l
WHERE value IS NULL OR value NOT IN ('High', 'medium', 'low')""")
PRODUCT_NAME_COLLISIONS = _with("""
SELECT product_name, count(DISTINCT product_id) AS products,
       count(DISTINCT category) AS categories
FROM products WHERE product_name IS NOT NULL GROUP BY product_name
HAVING count(DISTINCT product_id) >= 2""")
INGESTION_LAG_PROFILE = """
WITH dated AS (
  SELECT CAST(CASE WHEN regexp_full_match(sale_time,
                      '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
                  THEN try_strptime(CASE WHEN length(sale_time) = 10 THEN sale_time || ' 00:00:00'
                                         ELSE replace(sale_time, 'T', ' ') END,
                                    '%Y-%m-%d %H:%M:%S') END AS DATE) AS date,
         ingested_at
  FROM till_lines)
SELECT date, count(*) AS lines,
       count(*) FILTER (WHERE ingested_at >= CAST(date + INTERVAL 3 DAY AS TIMESTAMP))
         AS late_lines,
       max(date_diff('day', date, CAST(ingested_at AS DATE)))::INTEGER AS max_lag_days,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM dated WHERE date IS NOT NULL GROUP BY date"""

_ALERT_ITEMS = """
WITH parsed AS (
  SELECT response_id, area_code, fetched_at,
         CASE WHEN json_valid(body) THEN json_extract(body, '$.features') END AS features
  FROM alert_responses),
items AS (
  SELECT response_id, area_code, fetched_at, features,
         unnest(range(json_array_length(features)::BIGINT)) AS i
  FROM parsed WHERE json_type(features) = 'ARRAY'),
flat AS (
  SELECT response_id, area_code, fetched_at, (i + 1)::INTEGER AS position,
    coalesce(json_extract_string(features, '$[' || i || '].properties.event'), 'Unknown')
      AS event,
    coalesce(json_extract_string(features, '$[' || i || '].properties.areaDesc'), 'Unknown')
      AS area,
    coalesce(json_extract_string(features, '$[' || i || '].properties.severity'), 'Unknown')
      AS severity,
    coalesce(json_extract_string(features, '$[' || i || '].properties.description'),
             'No description available') AS description,
    coalesce(json_extract_string(features, '$[' || i || '].properties.instruction'),
             'No specific instructions provided') AS instruction
  FROM items)"""

ALERTS_FLATTEN = _ALERT_ITEMS + "\nSELECT * FROM flat"
ALERT_EVENT_COUNTS = _ALERT_ITEMS + """
SELECT area_code, event, severity, count(*) AS alerts, count(DISTINCT response_id) AS responses,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM flat GROUP BY area_code, event, severity"""
ALERTS_DIGEST = _ALERT_ITEMS + """,
blocks AS (
  SELECT response_id,
         string_agg(chr(10) || 'Event: ' || event || chr(10) || 'Area: ' || area || chr(10)
                    || 'Severity: ' || severity || chr(10) || 'Description: ' || description
                    || chr(10) || 'Instructions: ' || instruction || chr(10),
                    chr(10) || '---' || chr(10) ORDER BY position) AS text
  FROM flat GROUP BY response_id)
SELECT a.response_id, a.area_code, a.fetched_at,
  CASE WHEN a.body IS NULL OR NOT json_valid(a.body)
            OR json_type(a.body) <> 'OBJECT'
            OR NOT list_contains(json_keys(a.body), 'features')
         THEN 'Unable to fetch alerts or no alerts found.'
       WHEN json_type(a.body, '$.features') <> 'ARRAY'
            OR json_array_length(a.body, '$.features') = 0
         THEN 'No active alerts for this state.'
       ELSE b.text END AS digest
FROM alert_responses a LEFT JOIN blocks b ON a.response_id = b.response_id"""

_RESOLVE = """
WITH lp AS (
  SELECT latitude, longitude, body FROM point_responses
  QUALIFY row_number() OVER (PARTITION BY latitude, longitude
                             ORDER BY fetched_at DESC, response_id DESC) = 1),
res AS (
  SELECT latitude, longitude, body IS NULL AS no_body,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.properties.forecast') END
           AS forecast_url
  FROM lp),
lf AS (
  SELECT url, response_id, body FROM forecast_responses
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) = 1),
resolved AS (
  SELECT r.latitude, r.longitude, r.forecast_url, f.response_id AS forecast_response_id,
    CASE WHEN r.no_body OR r.forecast_url IS NULL
           THEN 'Unable to fetch forecast data for this location.'
         WHEN f.response_id IS NULL OR f.body IS NULL
           THEN 'Unable to fetch detailed forecast.' END AS failure,
    f.body AS forecast_body
  FROM res r LEFT JOIN lf f ON r.forecast_url = f.url),
periods AS (
  SELECT latitude, longitude,
         CASE WHEN json_valid(forecast_body)
              THEN json_extract(forecast_body, '$.properties.periods') END AS p
  FROM resolved WHERE failure IS NULL),
items AS (
  SELECT latitude, longitude, p,
         unnest(range(least(json_array_length(p), 5)::BIGINT)) AS i
  FROM periods WHERE json_type(p) = 'ARRAY'),
flat AS (
  SELECT latitude, longitude, (i + 1)::INTEGER AS position,
         json_extract_string(p, '$[' || i || '].name') AS name,
         TRY_CAST(json_extract_string(p, '$[' || i || '].temperature') AS INTEGER) AS temperature,
         json_extract_string(p, '$[' || i || '].temperatureUnit') AS temperature_unit,
         json_extract_string(p, '$[' || i || '].windSpeed') AS wind_speed,
         json_extract_string(p, '$[' || i || '].windDirection') AS wind_direction,
         json_extract_string(p, '$[' || i || '].detailedForecast') AS detailed_forecast
  FROM items)"""

FORECAST_RESOLVE = _RESOLVE + """
SELECT latitude, longitude, forecast_url, forecast_response_id, failure FROM resolved"""
FORECAST_PERIODS = _RESOLVE + "\nSELECT * FROM flat"
FORECAST_DIGEST = _RESOLVE + """,
blocks AS (
  SELECT latitude, longitude,
         string_agg(chr(10) || coalesce(name, '') || ':' || chr(10) || 'Temperature: '
                    || coalesce(CAST(temperature AS VARCHAR), '') || '°'
                    || coalesce(temperature_unit, '') || chr(10) || 'Wind: '
                    || coalesce(wind_speed, '') || ' ' || coalesce(wind_direction, '') || chr(10)
                    || 'Forecast: ' || coalesce(detailed_forecast, '') || chr(10),
                    chr(10) || '---' || chr(10) ORDER BY position) AS text
  FROM flat GROUP BY latitude, longitude)
SELECT r.latitude, r.longitude, coalesce(r.failure, b.text, '') AS forecast
FROM resolved r LEFT JOIN blocks b ON r.latitude = b.latitude AND r.longitude = b.longitude"""

WEATHER_REQUEST_PLAN = """
SELECT city, region, latitude, longitude, replace(lower(city), ' ', '_') AS city_slug,
       CAST(d AS DATE) AS date,
       'https://api.open-meteo.com/v1/forecast?latitude=' || CAST(latitude AS VARCHAR)
       || '&longitude=' || CAST(longitude AS VARCHAR)
       || '&daily=temperature_2m_max,temperature_2m_min,rain_sum,precipitation_hours&timezone='
       || timezone || '&start_date=' || strftime(d, '%Y-%m-%d')
       || '&end_date=' || strftime(d, '%Y-%m-%d') AS url
FROM city_locations,
     generate_series(DATE '2024-01-01', DATE '2025-06-30', INTERVAL 1 DAY) g(d)"""
WEATHER_DAILY_REPLAY = _with("""
SELECT * FROM weather WHERE date BETWEEN DATE '2024-01-01' AND DATE '2025-06-30'
UNION ALL
SELECT DATE '2024-01-01', 'Unknown', 'Unknown', 25.0, 15.0, 0.0, 0.0
WHERE NOT EXISTS (SELECT 1 FROM weather WHERE date = DATE '2024-01-01')""")
SALES_WEATHER_INSIGHTS_RUN = FINDINGS_DIGEST_TODAY

_RUN_DAY = "DATE '2025-06-30'"
DAILY_SALES_WEATHER_RUN = (
    FINDINGS_DIGEST_TODAY
    .replace("strftime(current_date, '%Y-%m-%d')", f"strftime({_RUN_DAY}, '%Y-%m-%d')")
    .replace("LEFT JOIN weather w ON w.date = d.date AND w.city = s.location",
             "LEFT JOIN weather_to_run_day w ON w.date = d.date AND w.city = s.location")
    .replace("\ndaily AS (", f"""
weather_to_run_day AS (
  SELECT * FROM weather WHERE date BETWEEN DATE '2024-01-01' AND {_RUN_DAY}
  UNION ALL
  SELECT DATE '2024-01-01', 'Unknown', 'Unknown', 25.0, 15.0, 0.0, 0.0
  WHERE NOT EXISTS (SELECT 1 FROM weather WHERE date = DATE '2024-01-01')),
daily AS (""", 1)
)


def _signed_pct(region: str) -> str:
    return (
        f"coalesce((SELECT '{region}: ' || CASE WHEN sales_change_pct < 0 THEN '-' ELSE '+' END"
        " || printf('%.2f', floor(abs(sales_change_pct) * 100 + 0.5) / 100)"
        " || '% on rainy days. ' FROM region_impact"
        f" WHERE region = '{region}' AND sales_change_pct IS NOT NULL), '')"
    )


FINDINGS_CONCLUSIONS = _with(f"""
SELECT 'Weather Impact by Region' AS title,
       'Regional analysis: ' || {_signed_pct('North')} || {_signed_pct('South')}
       || {_signed_pct('Central')} AS content
UNION ALL
SELECT 'Weather-Sensitive Products',
       'Weather-sensitive products: '
       || coalesce((SELECT product || ' has the best sales in ' || best_temperature
                    || ' conditions and the lowest in ' || worst_temperature
                    || ' conditions, with a difference of ' || sales_difference_percentage
                    || '. ' FROM temperature_findings WHERE position = 1), '')
       || coalesce((SELECT product || ' performs better on ' || performs_better_on
                    || ' with a difference of ' || sales_difference_percentage || '.'
                    FROM rain_findings WHERE position = 1), '')
UNION ALL
SELECT 'Store Performance by Size in Different Weather Conditions',
       'Store performance by size: '
       || coalesce((SELECT 'Small stores have ' || s.rainy_days_impact
                    || ' while large stores have ' || l.rainy_days_impact || '. '
                    FROM size_findings s, size_findings l
                    WHERE s.store_size = 'Small' AND l.store_size = 'Large'
                      AND s.sales_change_pct IS NOT NULL AND l.sales_change_pct IS NOT NULL), '')
       || coalesce((SELECT 'Small stores perform best in ' || s.best_temperature_range
                    || ' temperature conditions, while large stores perform best in '
                    || l.best_temperature_range || ' conditions.'
                    FROM size_findings s, size_findings l
                    WHERE s.store_size = 'Small' AND l.store_size = 'Large'
                      AND s.best_temperature_range IS NOT NULL
                      AND l.best_temperature_range IS NOT NULL), '')""")

_RAINY, _DRY = "count(*) FILTER (is_rainy)", "count(*) FILTER (NOT is_rainy)"
RAIN_BASKET_PAIRS = _with(f""",
flags AS (SELECT DISTINCT store_id, date, is_rainy FROM fact WHERE is_rainy IS NOT NULL),
items AS (SELECT DISTINCT t.transaction_id, t.store_id, t.date, t.product_id, f.is_rainy
          FROM transactions t JOIN flags f ON t.store_id = f.store_id AND t.date = f.date),
baskets AS (SELECT DISTINCT transaction_id, store_id, date, is_rainy FROM items),
totals AS (SELECT {_RAINY} AS r, {_DRY} AS d FROM baskets),
single AS (SELECT product_id, {_RAINY} AS r, {_DRY} AS d FROM items GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b,
         count(*) FILTER (a.is_rainy) AS rainy_baskets, count(*) FILTER (NOT a.is_rainy) AS dry_baskets
  FROM items a JOIN items b ON a.transaction_id = b.transaction_id AND a.store_id = b.store_id
   AND a.date = b.date AND a.product_id < b.product_id GROUP BY a.product_id, b.product_id)
SELECT p.*, CASE WHEN a.r * b.r > 0 THEN p.rainy_baskets::DOUBLE * t.r / (a.r * b.r) END AS rainy_lift,
       CASE WHEN a.d * b.d > 0 THEN p.dry_baskets::DOUBLE * t.d / (a.d * b.d) END AS dry_lift
FROM pairs p JOIN single a ON p.product_a = a.product_id JOIN single b ON p.product_b = b.product_id, totals t""")

WEATHER_SPELL_SALES = _with(""",
kinds AS (SELECT city, date, coalesce(rain_sum > 0, FALSE) AS rainy FROM weather),
starts AS (
  SELECT *, CASE WHEN lag(date) OVER w = date - INTERVAL 1 DAY AND lag(rainy) OVER w = rainy THEN 0 ELSE 1 END AS new
  FROM kinds WINDOW w AS (PARTITION BY city ORDER BY date)),
spells AS (SELECT *, sum(new) OVER (PARTITION BY city ORDER BY date) AS spell FROM starts),
places AS (SELECT *, count(*) OVER (PARTITION BY city, spell ORDER BY date) AS spell_day FROM spells)
SELECT s.region, s.is_rainy, p.spell_day, count(*) AS store_days,
       sum(s.daily_sales)::DOUBLE / count(*) AS average_daily_sales
FROM store_daily s JOIN places p ON p.city = s.location AND p.date = s.date
WHERE s.region IS NOT NULL AND s.is_rainy IS NOT NULL GROUP BY ALL""")

YEARLY_SALES_CHANGE_RAIN_SHARE = _with(f""",
months AS (
  SELECT region, date_trunc('month', date)::DATE AS month, sum(daily_sales)::DECIMAL(18,2) AS sales,
         count(*) AS days, {_RAINY} / count(*) AS share, avg(daily_sales::DOUBLE) FILTER (is_rainy) AS rainy,
         avg(daily_sales::DOUBLE) FILTER (NOT is_rainy) AS dry
  FROM store_daily WHERE region IS NOT NULL AND is_rainy IS NOT NULL GROUP BY region, 2),
effects AS (
  SELECT n.region, n.month, b.sales AS sales_before, n.sales AS sales_now, b.share AS rain_share_before,
         n.share AS rain_share_now, n.days * (n.share - b.share) * (b.rainy - b.dry) AS rain_effect
  FROM months n JOIN months b ON n.region = b.region AND b.month = n.month - INTERVAL 1 YEAR)
SELECT *, (sales_now - sales_before)::DOUBLE - rain_effect AS other_effect FROM effects""")

STORE_DEMAND_PLAN = _with(""",
banded AS (
  SELECT *, CASE WHEN temperature_max < 25 THEN 'Cool (< 25°C)' WHEN temperature_max <= 30 THEN 'Moderate (25-30°C)'
                 ELSE 'Hot (> 30°C)' END AS temperature_range
  FROM fact WHERE temperature_max IS NOT NULL AND date < DATE '2025-06-30'),
plan AS (
  SELECT s.store_id, coalesce(w.rain_sum > 0, FALSE) AS is_rainy,
         CASE WHEN temperature_max < 25 THEN 'Cool (< 25°C)' WHEN temperature_max <= 30 THEN 'Moderate (25-30°C)'
              ELSE 'Hot (> 30°C)' END AS temperature_range
  FROM stores s JOIN weather w ON w.city = s.location
  WHERE w.date = DATE '2025-06-30' AND w.temperature_max IS NOT NULL),
like_rows AS (SELECT b.* FROM banded b JOIN plan p USING (store_id, is_rainy, temperature_range)),
days AS (SELECT store_id, count(DISTINCT date) AS like_days FROM like_rows GROUP BY store_id)
SELECT store_id, product_id, any_value(product_name) AS product_name, any_value(is_rainy) AS is_rainy,
       any_value(temperature_range) AS temperature_range, any_value(like_days) AS like_days,
       sum(quantity)::DOUBLE / any_value(like_days) AS expected_units
FROM like_rows JOIN days USING (store_id) GROUP BY store_id, product_id""")


def _region_days_as_of(load: str) -> str:
    """Region-day sales from the lines and responses that had arrived by ``load``."""
    select = _with("SELECT region, date, daily_sales, had_rain FROM region_daily")
    return (
        select.replace("FROM till_lines", f"FROM (SELECT * FROM till_lines WHERE ingested_at < TIMESTAMP '{load}')")
        .replace("FROM weather_responses", f"FROM (SELECT * FROM weather_responses WHERE fetched_at < TIMESTAMP '{load}')")
    )


REPORTED_SALES_RESTATEMENT = f"""
WITH both_loads AS (
  SELECT coalesce(a.region, b.region) AS region, coalesce(a.date, b.date) AS date,
         coalesce(a.daily_sales, 0)::DECIMAL(18,2) AS sales_before,
         coalesce(b.daily_sales, 0)::DECIMAL(18,2) AS sales_after,
         a.had_rain AS had_rain_before, b.had_rain AS had_rain_after
  FROM ({_region_days_as_of('2025-04-01')}) a FULL JOIN ({_region_days_as_of('2025-07-01')}) b
    ON coalesce(a.region, chr(1)) = coalesce(b.region, chr(1)) AND a.date = b.date)
SELECT region, date, sales_before, sales_after, (sales_after - sales_before)::DECIMAL(18,2) AS sales_change,
       had_rain_before, had_rain_after
FROM both_loads WHERE date < DATE '2025-04-01'
 AND (sales_before <> sales_after OR had_rain_before IS DISTINCT FROM had_rain_after)"""

_GAPS = WEATHER_COVERAGE_GAPS.removeprefix(_ALL + "\n")
WEATHER_BACKFILL_PLAN = _with(f""",
gaps AS ({_GAPS}),
runs AS (
  SELECT city, min(date) AS start_date, max(date) AS end_date, count(*) AS days
  FROM (SELECT city, date, date - row_number() OVER (PARTITION BY city ORDER BY date)::INTEGER AS run FROM gaps)
  GROUP BY city, run)
SELECT r.*, l.latitude, l.longitude,
       'https://api.open-meteo.com/v1/forecast?latitude=' || CAST(latitude AS VARCHAR)
       || '&longitude=' || CAST(longitude AS VARCHAR)
       || '&daily=temperature_2m_max,temperature_2m_min,rain_sum,precipitation_hours&timezone='
       || timezone || '&start_date=' || strftime(start_date, '%Y-%m-%d')
       || '&end_date=' || strftime(end_date, '%Y-%m-%d') AS url
FROM runs r JOIN city_locations l ON r.city = l.city""")

ALERT_EPISODES = _ALERT_ITEMS + """,
counting AS (
  SELECT area_code, response_id, fetched_at,
         row_number() OVER area AS n, lead(fetched_at) OVER area AS next_fetch
  FROM alert_responses
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND list_contains(json_keys(body), 'features')
  WINDOW area AS (PARTITION BY area_code ORDER BY fetched_at, response_id)),
active AS (
  SELECT response_id, event, max(CASE severity WHEN 'Extreme' THEN 4 WHEN 'Severe' THEN 3
                                 WHEN 'Moderate' THEN 2 WHEN 'Minor' THEN 1 ELSE 0 END) AS worst
  FROM flat GROUP BY response_id, event),
placed AS (
  SELECT c.*, a.event, a.worst, n - row_number() OVER (PARTITION BY area_code, event ORDER BY n) AS run
  FROM counting c JOIN active a ON c.response_id = a.response_id)
SELECT area_code, event, arg_min(response_id, n)::BIGINT AS first_response_id, min(fetched_at) AS first_seen,
       max(fetched_at) AS last_seen, max(struct_pack(n := n, t := next_fetch)).t AS ended_at, count(*) AS responses,
       ['Unknown', 'Minor', 'Moderate', 'Severe', 'Extreme'][max(worst) + 1] AS worst_severity
FROM placed GROUP BY area_code, event, run"""

_DAY_RAIN = """,
selling_days AS (SELECT DISTINCT store_id, date, is_rainy FROM fact WHERE is_rainy IS NOT NULL)"""
CUSTOMER_WEATHER_SEGMENTS = _with(_DAY_RAIN + """,
shares AS (SELECT store_id, avg(is_rainy::INTEGER) AS share FROM selling_days GROUP BY store_id),
counted AS (
  SELECT customer_id, count(*) AS visits, count(*) FILTER (WHERE is_rainy) AS rainy_visits,
         sum(share) AS expected_rainy_visits, sqrt(sum(share * (1 - share))) AS spread
  FROM (SELECT DISTINCT customer_id, store_id, date FROM transactions) v
  JOIN selling_days USING (store_id, date) JOIN shares USING (store_id)
  GROUP BY customer_id),
scored AS (
  SELECT *, CASE WHEN spread > 0 THEN (rainy_visits - expected_rainy_visits) / spread END AS z FROM counted)
SELECT customer_id, visits, rainy_visits, expected_rainy_visits, z,
       CASE WHEN visits < 10 THEN 'too few visits' WHEN z > 1.96 THEN 'rainy days'
            WHEN z < -1.96 THEN 'dry days' ELSE 'any weather' END AS segment
FROM scored""")

STORE_HOURLY_VISITS_BY_RAIN = _with(_DAY_RAIN + """,
timed AS (
  SELECT invoice_id, store_id, try_strptime(replace(sale_time, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS t
  FROM till_lines
  WHERE regexp_full_match(sale_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')),
hours AS (
  SELECT invoice_id AS transaction_id, store_id, t::DATE AS date, hour(min(t))::INTEGER AS hour
  FROM timed WHERE t IS NOT NULL GROUP BY ALL)
SELECT v.store_id, d.is_rainy, hour, count(*) AS visits, any_value(n) AS days,
       count(*) / any_value(n) AS visits_per_day
FROM (SELECT DISTINCT transaction_id, store_id, date FROM transactions) v
LEFT JOIN hours h ON h.transaction_id = v.transaction_id AND h.store_id = v.store_id AND h.date = v.date
JOIN selling_days d ON d.store_id = v.store_id AND d.date = v.date
JOIN (SELECT store_id, is_rainy, count(*) AS n FROM selling_days GROUP BY ALL) c
  ON c.store_id = d.store_id AND c.is_rainy = d.is_rainy
GROUP BY v.store_id, d.is_rainy, hour""")

# Amounts in cents; sums of the middle two values stand for twice a median.
UNUSUAL_STORE_DAYS = _with(""",
days AS (
  SELECT s.store_id, w.date, CASE WHEN w.rain_sum > 0 THEN TRUE ELSE FALSE END AS is_rainy, d.daily_sales,
         (d.daily_sales * 100)::BIGINT AS cents
  FROM weather w JOIN stores s ON w.city = s.location
  JOIN (SELECT store_id, min(date) AS first_date FROM store_daily GROUP BY store_id) f ON f.store_id = s.store_id
  LEFT JOIN store_daily d ON d.store_id = s.store_id AND d.date = w.date
  WHERE w.date BETWEEN first_date AND (SELECT max(date) FROM store_daily)),
compared AS (
  SELECT a.store_id, a.date, a.is_rainy, a.daily_sales, a.cents, count(*) AS every, count(b.cents) AS n,
         list_sort(list(b.cents) FILTER (WHERE b.cents IS NOT NULL)) AS v
  FROM days a JOIN days b ON a.store_id = b.store_id AND a.is_rainy = b.is_rainy
    AND b.date BETWEEN a.date - 90 AND a.date - 1
  GROUP BY ALL HAVING count(b.cents) >= 10),
middle AS (SELECT *, v[(n + 1) // 2] + v[n // 2 + 1] AS twice FROM compared),
off AS (SELECT *, list_sort(list_transform(v, lambda x: abs(2 * x - twice))) AS o FROM middle),
judged AS (SELECT *, o[(n + 1) // 2] + o[n // 2 + 1] AS four FROM off)
SELECT * FROM (
  SELECT store_id, date, is_rainy, coalesce(daily_sales, 0)::DECIMAL(18,2) AS daily_sales, n AS comparison_days,
         twice / 200 AS expected_sales, four / 400 AS spread,
         CASE WHEN cents IS NULL THEN CASE WHEN 10 * (every - n) <= every THEN 'no sales' END
              WHEN 4 * cents - 2 * twice > 5 * four THEN 'high'
              WHEN 2 * twice - 4 * cents > 5 * four THEN 'low' END AS kind
  FROM judged)
WHERE kind IS NOT NULL""")

REPAIRED_WEATHER_FACT = _with(""",
usable AS (SELECT * FROM weather WHERE temperature_max IS NOT NULL AND rain_sum IS NOT NULL),
needed AS (SELECT DISTINCT date, location FROM fact),
homes AS (
  SELECT location, coalesce(
      (SELECT min(city) FROM city_locations WHERE city = location),
      (SELECT min(city) FROM city_locations WHERE """ + _NORM.format(c="city") + " = " + _NORM.format(c="location") + """))
    AS home
  FROM (SELECT DISTINCT location FROM fact)),
choices AS (
  SELECT n.date, n.location, 'own' AS source, 0 AS km, u.* EXCLUDE (date)
  FROM needed n JOIN usable u ON u.date = n.date AND u.city = n.location
  UNION ALL
  SELECT n.date, n.location, CASE WHEN u.city = h.home THEN 'respelt' ELSE 'nearest' END,
         2 * 6371 * asin(sqrt(power(sin(radians(b.latitude - a.latitude) / 2), 2) + cos(radians(a.latitude))
           * cos(radians(b.latitude)) * power(sin(radians(b.longitude - a.longitude) / 2), 2))), u.* EXCLUDE (date)
  FROM needed n JOIN homes h ON h.location = n.location JOIN city_locations a ON a.city = h.home
  JOIN usable u ON u.date = n.date JOIN city_locations b ON b.city = u.city),
chosen AS (
  SELECT * FROM choices
  QUALIFY row_number() OVER (PARTITION BY date, location
    ORDER BY CASE source WHEN 'own' THEN 0 WHEN 'respelt' THEN 1 ELSE 2 END, km, city) = 1)
SELECT f.* EXCLUDE (temperature_max, temperature_min, rain_sum, precipitation_hours, is_rainy),
       CASE WHEN source IS NULL THEN f.temperature_max ELSE c.temperature_max END AS temperature_max,
       CASE WHEN source IS NULL THEN f.temperature_min ELSE c.temperature_min END AS temperature_min,
       CASE WHEN source IS NULL THEN f.rain_sum ELSE c.rain_sum END AS rain_sum,
       CASE WHEN source IS NULL THEN f.precipitation_hours ELSE c.precipitation_hours END AS precipitation_hours,
       CASE WHEN source IS NULL THEN f.is_rainy ELSE c.rain_sum > 0 END AS is_rainy,
       source AS weather_source, km AS distance_km
FROM fact f LEFT JOIN chosen c ON c.date = f.date AND c.location = f.location""")

# Squared differences of each side come from variances over all its store-days.
CATEGORY_TEMPERATURE_THRESHOLD = _with(""",
days AS (SELECT store_id, date, temperature_max AS t FROM store_daily WHERE temperature_max IS NOT NULL),
amounts AS (
  SELECT category, store_id, date, sum(total_sales) AS amount FROM fact WHERE category IS NOT NULL GROUP BY ALL),
filled AS (
  SELECT k.category, d.*, coalesce(a.amount, 0)::DOUBLE AS amount
  FROM (SELECT DISTINCT category, store_id FROM amounts) k JOIN days d ON d.store_id = k.store_id
  LEFT JOIN amounts a ON a.category = k.category AND a.store_id = d.store_id AND a.date = d.date),
scaled AS (
  SELECT *, amount / mean AS x FROM (SELECT *, avg(amount) OVER (PARTITION BY category, store_id) AS mean FROM filled)
  WHERE mean > 0),
sides AS (
  SELECT DISTINCT category, t, count(*) OVER (PARTITION BY category) AS n,
         count(*) OVER cooler AS n0, avg(x) OVER cooler AS x0, var_pop(x) OVER cooler AS v0,
         count(*) OVER warmer AS n1, avg(x) OVER warmer AS x1, var_pop(x) OVER warmer AS v1
  FROM scaled
  WINDOW cooler AS (PARTITION BY category ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP),
         warmer AS (PARTITION BY category ORDER BY t RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
errors AS (
  SELECT *, n0 * v0 + n1 * v1 AS error, min(n0 * v0 + n1 * v1) OVER (PARTITION BY category) AS smallest
  FROM sides WHERE 10 * least(n0, n1) >= n)
SELECT category, n AS store_days, t AS threshold, x0 AS cooler_index, x1 AS warmer_index
FROM errors WHERE error <= smallest * (1 + 1e-9)
QUALIFY row_number() OVER (PARTITION BY category ORDER BY t) = 1""")

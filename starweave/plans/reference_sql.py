"""DuckDB SQL stating what each job returns, used to test the Spark jobs.

The SQL reads the source and mart tables registered as views under their own
names (customers, products, prices, invoices, invoice_lines, mart_customers,
mart_products, mart_time, mart_sales).  It is written independently of the
Spark code: plain joins and GROUP BY ROLLUP / CUBE, no pre-aggregation.
Each constant is named after the job whose result it states.
"""

from __future__ import annotations

# --- building blocks: the star as common table expressions ----------------

_CTES = {
    "latest": """latest AS (
    SELECT customer_id, max(invoice_date) AS latest
    FROM invoices WHERE customer_id IS NOT NULL GROUP BY customer_id)""",
    "dim_customer": """dim_customer AS (
    SELECT DISTINCT customer_id, sex,
        CASE WHEN age < 30 THEN '<30 ans' WHEN age <= 45 THEN '30-45 ans'
             WHEN age <= 60 THEN '46-60 ans' ELSE '>60 ans' END AS age_band
    FROM (SELECT c.customer_id, c.sex,
                 CAST((epoch_us(l.latest) - epoch_us(c.birth_date)) // 31557600000000 AS INTEGER) AS age
          FROM customers c JOIN latest l ON c.customer_id = l.customer_id))""",
    "dim_product": """dim_product AS (
    SELECT product_id,
        NULLIF(regexp_extract(designation, '[^.]+'), '') AS name,
        NULLIF(regexp_extract(substr(designation, d1 + 1), '[^.]+'), '') AS category,
        CASE WHEN d1 > 0 AND d2 > 0
             THEN NULLIF(regexp_extract(substr(designation, d1 + d2 + 1), '[^.]+'), '') END AS subcategory
    FROM (SELECT product_id, designation, instr(designation, '.') AS d1,
                 instr(substr(designation, instr(designation, '.') + 1), '.') AS d2
          FROM products))""",
    "dim_place": """dim_place AS (
    SELECT customer_id AS place_id, substr(toks[3], 1, 3) AS country_code,
           toks[3] AS country, toks[2] AS city, toks[1] AS postal_code
    FROM (SELECT customer_id,
                 regexp_extract_all(substr(address, instr(address, ',') + 1), '[^,]+') AS toks
          FROM customers))""",
    "dim_calendar": """bounds AS (
    SELECT min(invoice_date) AS lo, max(invoice_date) AS hi FROM invoices),
calendar_days AS (
    SELECT CAST(CAST(lo AS DATE) + CAST(i AS INTEGER) AS DATE) AS day
    FROM bounds, range(0, (epoch_us(hi) - epoch_us(lo) + 86399999999) // 86400000000 + 1) AS t(i)
    WHERE lo IS NOT NULL),
dim_calendar AS (
    SELECT CAST(dayofyear(day) AS VARCHAR) || '-' || CAST(year(day) AS VARCHAR) AS day_id,
           CAST(dayofyear(day) AS INTEGER) AS day_of_year, CAST(month(day) AS INTEGER) AS month,
           CAST(year(day) AS INTEGER) AS year, CAST(quarter(day) AS INTEGER) AS quarter,
           CAST((dayofyear(day) - 1) // 7 + 1 AS INTEGER) AS week,
           rpad(upper(dayname(day)), 9, ' ') AS day_name
    FROM calendar_days)""",
    "fact_all": """fact_all AS (
    SELECT c.customer_id, l.product_id, c.customer_id AS place_id,
           CAST(dayofyear(i.invoice_date) AS VARCHAR) || '-' || CAST(year(i.invoice_date) AS VARCHAR) AS day_id,
           CAST(l.quantity * p.unit_price * (1 - p.discount_pct * 0.01) AS DECIMAL(38,6)) AS amount,
           l.quantity, p.unit_price, p.discount_pct,
           CAST((epoch_us(i.invoice_date) - epoch_us(c.birth_date)) // 31557600000000 AS INTEGER) AS age
    FROM invoice_lines l
    JOIN invoices i ON l.invoice_id = i.invoice_id AND i.invoice_date IS NOT NULL
    JOIN customers c ON c.customer_id = i.customer_id
    JOIN prices p ON p.price_id = l.price_id
    WHERE l.product_id IN (SELECT product_id FROM products))""",
    "fact": """fact AS (SELECT DISTINCT * FROM fact_all)""",
    "star": """star AS (
    SELECT t.year, c.region, p.category, p.name, s.quantity * s.unit_price AS sale
    FROM mart_sales s
    JOIN mart_time t ON s.time_id = t.time_id
    JOIN mart_customers c ON s.customer_id = c.customer_id
    JOIN mart_products p ON s.product_id = p.product_id)""",
}

_NEEDS = {
    "dim_customer": ["latest", "dim_customer"],
    "fact": ["fact_all", "fact"],
}


def _with(*names: str) -> str:
    parts: list[str] = []
    for name in names:
        for part in _NEEDS.get(name, [name]):
            if _CTES[part] not in parts:
                parts.append(_CTES[part])
    return "WITH " + ",\n".join(parts) + "\n"


def _validation(dim: str, key: str, levels: list[str], label: str) -> str:
    edges = "\n    UNION ALL ".join(
        f"SELECT CAST({key} AS VARCHAR) AS row_key, '{c}' AS level, '{p}' AS parent_level, "
        f"CAST({c} AS VARCHAR) AS child, CAST({p} AS VARCHAR) AS parent FROM {dim}"
        for c, p in zip([key] + levels, levels)
    )
    nulls = "\nUNION ".join(
        f"SELECT '{label}', CAST({key} AS VARCHAR), 'NOT NULL', '{lvl}', CAST(NULL AS VARCHAR) "
        f"FROM {dim} WHERE {lvl} IS NULL"
        for lvl in levels
    )
    return (
        _with(dim)
        + f""", edges AS (
    {edges}),
bad AS (
    SELECT level, child FROM edges WHERE child IS NOT NULL AND parent IS NOT NULL
    GROUP BY level, child HAVING count(DISTINCT parent) > 1)
SELECT DISTINCT '{label}' AS label, e.row_key, 'CHILD OF' AS relationship, e.level, e.parent_level
FROM edges e JOIN bad b ON e.level = b.level AND e.child = b.child
UNION
{nulls}
"""
    )


def _profile(name: str, dim: str, key: str, levels: list[str]) -> str:
    chain = [key] + levels
    return "\nUNION ALL ".join(
        f"SELECT '{name}' AS hierarchy, '{lvl}' AS level, {i} AS position, "
        + (f"'{chain[i + 1]}'" if i + 1 < len(chain) else "CAST(NULL AS VARCHAR)")
        + f" AS parent_level, count(DISTINCT CAST({lvl} AS VARCHAR)) AS members, "
        f"count(*) FILTER (WHERE {lvl} IS NULL) AS nulls FROM {dim}"
        for i, lvl in enumerate(chain)
    )


PRODUCT_LEVELS = ["name", "subcategory", "category"]
CUSTOMER_LEVELS = ["age_band", "sex"]
PLACE_LEVELS = ["postal_code", "city", "country"]
CALENDAR_LEVELS = ["day_name", "day_of_year", "week", "month", "quarter", "year"]

# --- dimensions and fact ---------------------------------------------------

DIM_CUSTOMER = _with("dim_customer") + "SELECT * FROM dim_customer"
DIM_PRODUCT = _with("dim_product") + "SELECT * FROM dim_product"
DIM_PLACE = _with("dim_place") + "SELECT * FROM dim_place"
DIM_CALENDAR = _with("dim_calendar") + "SELECT * FROM dim_calendar"
FACT_SALES = _with("fact") + "SELECT * FROM fact"
FACT_SALES_ALL_LINES = _with("fact_all") + "SELECT * FROM fact_all"

# --- warehouse reports -----------------------------------------------------

REVENUE_BY_PRODUCT = _with("fact", "dim_product") + """
SELECT p.product_id, p.name, CAST(sum(f.amount) AS DECIMAL(38,6)) AS revenue
FROM fact f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.product_id, p.name ORDER BY p.product_id"""

REVENUE_CATEGORY_MONTH_ROLLUP = _with("fact", "dim_product", "dim_calendar") + """
SELECT p.category, t.month, CAST(sum(f.amount) AS DECIMAL(38,6)) AS revenue,
       CAST(grouping(p.category, t.month) AS BIGINT) AS grouping_id
FROM fact f JOIN dim_product p ON f.product_id = p.product_id
JOIN dim_calendar t ON f.day_id = t.day_id
GROUP BY ROLLUP (p.category, t.month)"""

REVENUE_RANK_BY_AGE_BAND = _with("fact", "dim_customer") + """
SELECT c.age_band, CAST(sum(f.amount) AS DECIMAL(38,6)) AS revenue,
       CAST(rank() OVER (ORDER BY sum(f.amount) DESC NULLS FIRST) AS INTEGER) AS rank
FROM fact f JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY c.age_band"""

TOP_PRODUCTS_BY_QUANTITY = _with("fact", "dim_product") + """
SELECT product_id, name, total_quantity FROM (
    SELECT p.product_id, p.name, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
           rank() OVER (ORDER BY sum(f.quantity) DESC NULLS FIRST) AS rnk
    FROM fact f JOIN dim_product p ON f.product_id = p.product_id
    GROUP BY p.product_id, p.name)
WHERE rnk BETWEEN 1 AND 3"""

REVENUE_PRODUCT_HIERARCHY_ROLLUP = _with("fact", "dim_product") + """
SELECT p.category, p.subcategory, p.name, CAST(sum(f.amount) AS DECIMAL(38,6)) AS revenue,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(grouping(p.category, p.subcategory, p.name) AS BIGINT) AS grouping_id
FROM fact f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY ROLLUP (p.category, p.subcategory, p.name)"""

REVENUE_PLACE_ROLLUP = _with("fact", "dim_place") + """
SELECT l.country, l.city, l.postal_code, CAST(sum(f.amount) AS DECIMAL(38,6)) AS revenue,
       CAST(grouping(l.country, l.city, l.postal_code) AS BIGINT) AS grouping_id
FROM fact f JOIN dim_place l ON f.place_id = l.place_id
GROUP BY ROLLUP (l.country, l.city, l.postal_code)"""

REVENUE_CALENDAR_ROLLUP = _with("fact", "dim_calendar") + """
SELECT t.year, t.quarter, t.month, CAST(sum(f.amount) AS DECIMAL(38,6)) AS revenue,
       CAST(count(*) AS BIGINT) AS rows, CAST(grouping(t.year, t.quarter, t.month) AS BIGINT) AS grouping_id
FROM fact f JOIN dim_calendar t ON f.day_id = t.day_id
GROUP BY ROLLUP (t.year, t.quarter, t.month)"""

REVENUE_BY_YEAR_MONTH = _with("fact", "dim_calendar") + """
SELECT t.year, t.month, CAST(count(*) AS BIGINT) AS rows, CAST(sum(f.amount) AS DECIMAL(38,6)) AS revenue
FROM fact f JOIN dim_calendar t ON f.day_id = t.day_id GROUP BY t.year, t.month"""

REVENUE_BY_WEEK = _with("fact", "dim_calendar") + """
SELECT t.year, t.week, CAST(count(*) AS BIGINT) AS rows, CAST(sum(f.amount) AS DECIMAL(38,6)) AS revenue
FROM fact f JOIN dim_calendar t ON f.day_id = t.day_id GROUP BY t.year, t.week"""

REVENUE_BY_WEEKDAY = _with("fact", "dim_calendar") + """
SELECT t.day_name, CAST(count(*) AS BIGINT) AS rows, CAST(sum(f.amount) AS DECIMAL(38,6)) AS revenue
FROM fact f JOIN dim_calendar t ON f.day_id = t.day_id GROUP BY t.day_name"""

BEST_MONTH_PER_YEAR = _with("fact", "dim_calendar") + """
SELECT year, month, revenue FROM (
    SELECT t.year, t.month, CAST(sum(f.amount) AS DECIMAL(38,6)) AS revenue,
           rank() OVER (PARTITION BY t.year ORDER BY sum(f.amount) DESC NULLS FIRST) AS rnk
    FROM fact f JOIN dim_calendar t ON f.day_id = t.day_id GROUP BY t.year, t.month)
WHERE rnk = 1"""

CUMULATIVE_REVENUE_BY_MONTH = _with("fact", "dim_calendar") + """
SELECT year, month, revenue,
       CAST(sum(revenue) OVER (PARTITION BY year ORDER BY month) AS DECIMAL(38,6)) AS cumulative_revenue
FROM (SELECT t.year, t.month, CAST(sum(f.amount) AS DECIMAL(38,6)) AS revenue
      FROM fact f JOIN dim_calendar t ON f.day_id = t.day_id GROUP BY t.year, t.month)"""

DAILY_REVENUE_WITH_GAPS = _with("fact", "dim_calendar") + """
SELECT t.day_id, CAST(make_date(t.year, 1, 1) + (t.day_of_year - 1) AS DATE) AS day,
       CAST(count(f.day_id) AS BIGINT) AS fact_rows,
       CAST(coalesce(sum(f.amount), 0) AS DECIMAL(38,6)) AS revenue
FROM dim_calendar t LEFT JOIN fact f ON f.day_id = t.day_id
GROUP BY t.day_id, t.year, t.day_of_year"""

REVENUE_CUBE_SEX_BAND_CATEGORY = _with("fact", "dim_customer", "dim_product") + """
SELECT c.sex, c.age_band, p.category, CAST(sum(f.amount) AS DECIMAL(38,6)) AS revenue,
       CAST(grouping(c.sex, c.age_band, p.category) AS BIGINT) AS grouping_id
FROM fact f JOIN dim_customer c ON f.customer_id = c.customer_id
JOIN dim_product p ON f.product_id = p.product_id
GROUP BY CUBE (c.sex, c.age_band, p.category)"""

TOP_PRODUCTS_PER_CATEGORY = _with("fact", "dim_product") + """
SELECT category, product_id, name, revenue, CAST(rnk AS INTEGER) AS rank FROM (
    SELECT p.category, p.product_id, p.name, CAST(sum(f.amount) AS DECIMAL(38,6)) AS revenue,
           rank() OVER (PARTITION BY p.category ORDER BY sum(f.amount) DESC NULLS FIRST) AS rnk
    FROM fact f JOIN dim_product p ON f.product_id = p.product_id
    GROUP BY p.category, p.product_id, p.name)
WHERE rnk <= 3"""

TOP_CUSTOMERS_BY_REVENUE = _with("fact") + """
SELECT customer_id, revenue, CAST(rnk AS INTEGER) AS rank FROM (
    SELECT customer_id, CAST(sum(amount) AS DECIMAL(38,6)) AS revenue,
           rank() OVER (ORDER BY sum(amount) DESC NULLS FIRST) AS rnk
    FROM fact GROUP BY customer_id)
WHERE rnk <= 10"""

REVENUE_SHARE_BY_CATEGORY = _with("fact", "dim_product") + """
SELECT p.category, CAST(sum(f.amount) AS DECIMAL(38,6)) AS revenue,
       CASE WHEN (SELECT sum(amount) FROM fact) <> 0
            THEN CAST(sum(f.amount) AS DOUBLE) / CAST((SELECT sum(amount) FROM fact) AS DOUBLE) END AS share
FROM fact f JOIN dim_product p ON f.product_id = p.product_id GROUP BY p.category"""

CUSTOMER_PURCHASE_SUMMARY = _with("fact", "dim_calendar") + """
SELECT f.customer_id, CAST(count(*) AS BIGINT) AS fact_rows, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(f.amount) AS DECIMAL(38,6)) AS revenue,
       min(CAST(make_date(t.year, 1, 1) + (t.day_of_year - 1) AS DATE)) AS first_day,
       max(CAST(make_date(t.year, 1, 1) + (t.day_of_year - 1) AS DATE)) AS last_day
FROM fact f JOIN dim_calendar t ON f.day_id = t.day_id GROUP BY f.customer_id"""

REVENUE_BY_AGE_AT_SALE = _with("fact") + """
SELECT age, CAST(count(*) AS BIGINT) AS rows, CAST(sum(amount) AS DECIMAL(38,6)) AS revenue
FROM fact GROUP BY age"""

DISCOUNT_BY_CATEGORY = _with("fact", "dim_product") + """
SELECT category, rows, gross, net, CAST(gross - net AS DECIMAL(38,6)) AS discount FROM (
    SELECT p.category, CAST(count(*) AS BIGINT) AS rows,
           CAST(sum(f.quantity * f.unit_price) AS DECIMAL(38,6)) AS gross,
           CAST(sum(f.amount) AS DECIMAL(38,6)) AS net
    FROM fact f JOIN dim_product p ON f.product_id = p.product_id
    WHERE f.amount IS NOT NULL GROUP BY p.category)"""

SEGMENT_SIZES = _with("dim_customer") + """
SELECT age_band, sex, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM dim_customer GROUP BY age_band, sex"""

UNSOLD_PRODUCTS = _with("fact") + """
SELECT product_id, designation FROM products
WHERE product_id NOT IN (SELECT product_id FROM fact)"""

# --- mart reports ----------------------------------------------------------

AVG_SALE_ROLLUP = _with("star") + """
SELECT year, region, category, CAST(sum(sale) AS DOUBLE) / count(sale) AS avg_sale,
       CAST(grouping(year, region, category) AS BIGINT) AS grouping_id
FROM star WHERE year = 2009 OR year = 2010
GROUP BY ROLLUP (year, region, category)"""

AVG_SALE_CUBE = _with("star") + """
SELECT year, region, category, CAST(sum(sale) AS DOUBLE) / count(sale) AS avg_sale,
       CAST(grouping(year, region, category) AS BIGINT) AS grouping_id
FROM star WHERE year = 2009 OR year = 2010
GROUP BY CUBE (year, region, category)"""

YEARLY_ROLLUP_RANK = _with("star") + """
SELECT year, category, name, CAST(rnk AS INTEGER) AS rank, revenue, grouping_id FROM (
    SELECT year, category, name, CAST(sum(sale) AS DECIMAL(38,2)) AS revenue,
           CAST(grouping(year, category, name) AS BIGINT) AS grouping_id,
           rank() OVER (PARTITION BY year ORDER BY sum(sale) DESC NULLS FIRST) AS rnk
    FROM star GROUP BY ROLLUP (year, category, name))
WHERE rnk = 1"""

BEST_PRODUCT_PER_YEAR = _with("star") + """
SELECT year, category, name, CAST(rnk AS INTEGER) AS rank, revenue FROM (
    SELECT year, category, name, CAST(sum(sale) AS DECIMAL(38,2)) AS revenue,
           rank() OVER (PARTITION BY year ORDER BY sum(sale) DESC NULLS FIRST) AS rnk
    FROM star GROUP BY year, category, name)
WHERE rnk = 1"""

MART_CATEGORY_RANK_PER_YEAR = _with("star") + """
SELECT year, category, CAST(sum(sale) AS DECIMAL(38,2)) AS revenue,
       CAST(rank() OVER (PARTITION BY year ORDER BY sum(sale) DESC NULLS FIRST) AS INTEGER) AS rank
FROM star GROUP BY year, category"""

MART_REVENUE_BY_REGION_YEAR = _with("star") + """
SELECT year, region, CAST(count(*) AS BIGINT) AS sales, CAST(sum(sale) AS DECIMAL(38,2)) AS revenue
FROM star GROUP BY year, region"""

MART_REVENUE_YEAR_OVER_YEAR = _with("star") + """, yearly AS (
    SELECT category, year, CAST(sum(sale) AS DECIMAL(38,2)) AS revenue FROM star GROUP BY category, year)
SELECT y.category, y.year, y.revenue, p.revenue AS previous_revenue,
       CASE WHEN p.revenue <> 0 THEN CAST(y.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) - 1 END AS growth
FROM yearly y LEFT JOIN yearly p
  ON y.category IS NOT DISTINCT FROM p.category AND p.year = y.year - 1"""

MART_UNRESOLVED_SALES = """
SELECT s.*, CASE
    WHEN s.customer_id IS NULL OR s.customer_id NOT IN (SELECT customer_id FROM mart_customers) THEN 'no_customer'
    WHEN s.product_id NOT IN (SELECT product_id FROM mart_products) THEN 'no_product'
    WHEN s.time_id NOT IN (SELECT time_id FROM mart_time) THEN 'no_time' END AS reason
FROM mart_sales s
WHERE s.customer_id IS NULL OR s.customer_id NOT IN (SELECT customer_id FROM mart_customers)
   OR s.product_id NOT IN (SELECT product_id FROM mart_products)
   OR s.time_id NOT IN (SELECT time_id FROM mart_time)"""

# --- audits ----------------------------------------------------------------

CUSTOMERS_WITHOUT_INVOICES = """
SELECT DISTINCT customer_id FROM customers
WHERE customer_id NOT IN (SELECT customer_id FROM invoices WHERE customer_id IS NOT NULL)"""

LATE_INVOICES = """
SELECT invoice_id, customer_id, invoice_date, loaded_at,
       CAST(epoch_us(loaded_at) - epoch_us(invoice_date) AS DOUBLE) / 86400000000.0 AS delay_days
FROM invoices
WHERE invoice_date IS NOT NULL AND epoch_us(loaded_at) - epoch_us(invoice_date) > 2592000000000"""

CUSTOMER_BAND_CHANGES = """
WITH before_latest AS (
    SELECT customer_id, max(invoice_date) AS latest FROM invoices
    WHERE customer_id IS NOT NULL AND loaded_at < TIMESTAMP '2011-01-01 00:00:00' GROUP BY customer_id),
after_latest AS (
    SELECT customer_id, max(invoice_date) AS latest FROM invoices
    WHERE customer_id IS NOT NULL GROUP BY customer_id),
banded AS (
    SELECT 'before' AS side, c.customer_id, c.sex,
           CAST((epoch_us(l.latest) - epoch_us(c.birth_date)) // 31557600000000 AS INTEGER) AS age
    FROM customers c JOIN before_latest l ON c.customer_id = l.customer_id
    UNION ALL
    SELECT 'after', c.customer_id, c.sex,
           CAST((epoch_us(l.latest) - epoch_us(c.birth_date)) // 31557600000000 AS INTEGER)
    FROM customers c JOIN after_latest l ON c.customer_id = l.customer_id),
dims AS (
    SELECT DISTINCT side, customer_id, sex,
        CASE WHEN age < 30 THEN '<30 ans' WHEN age <= 45 THEN '30-45 ans'
             WHEN age <= 60 THEN '46-60 ans' ELSE '>60 ans' END AS age_band
    FROM banded)
SELECT b.customer_id, b.sex, b.age_band AS band_before, a.age_band AS band_after
FROM dims b JOIN dims a
  ON b.side = 'before' AND a.side = 'after' AND b.customer_id = a.customer_id
 AND b.sex IS NOT DISTINCT FROM a.sex AND b.age_band <> a.age_band"""

INVOICE_TOTALS = """
WITH pairs AS (
    SELECT l.invoice_id, l.quantity * p.unit_price * (1 - p.discount_pct * 0.01) AS term
    FROM invoice_lines l JOIN prices p ON l.price_id = p.price_id),
counts AS (SELECT invoice_id, count(*) AS line_rows FROM invoice_lines GROUP BY invoice_id),
totals AS (SELECT invoice_id, sum(term) AS total FROM pairs GROUP BY invoice_id)
SELECT i.invoice_id, CAST(coalesce(c.line_rows, 0) AS BIGINT) AS line_rows,
       CAST(t.total AS DECIMAL(38,6)) AS total
FROM (SELECT DISTINCT invoice_id FROM invoices) i
LEFT JOIN counts c ON i.invoice_id = c.invoice_id
LEFT JOIN totals t ON i.invoice_id = t.invoice_id"""

FACT_DUPLICATE_COLLAPSE = _with("fact_all") + """
SELECT customer_id, product_id, day_id, quantity, unit_price, discount_pct, age, amount,
       CAST(count(*) AS BIGINT) AS lines, CAST((count(*) - 1) * amount AS DECIMAL(38,6)) AS lost_amount
FROM fact_all
GROUP BY customer_id, product_id, place_id, day_id, amount, quantity, unit_price, discount_pct, age
HAVING count(*) >= 2"""


def _key_audit(table: str, key: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{key}' AS key_column,
       CAST((SELECT count(*) FROM {table}) AS BIGINT) AS rows,
       CAST((SELECT count(DISTINCT {key}) FROM {table}) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL
                                  GROUP BY {key} HAVING count(*) >= 2)) AS BIGINT) AS duplicated_keys,
       CAST((SELECT count(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {table})
                                  WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) >= 2)) AS BIGINT)
           AS conflicting_keys"""


SOURCE_KEY_AUDIT = "\nUNION ALL\n".join(
    _key_audit(t, k)
    for t, k in [
        ("customers", "customer_id"),
        ("products", "product_id"),
        ("prices", "price_id"),
        ("invoices", "invoice_id"),
    ]
)

KEY_UNIQUENESS_AUDIT = _with("dim_customer", "dim_calendar") + """
SELECT table_name, key_column, rows, distinct_keys, duplicated_keys, duplicated_keys = 0 AS passed FROM (
    SELECT 'dim_customer' AS table_name, 'customer_id' AS key_column,
           CAST((SELECT count(*) FROM dim_customer) AS BIGINT) AS rows,
           CAST((SELECT count(DISTINCT customer_id) FROM dim_customer) AS BIGINT) AS distinct_keys,
           CAST((SELECT count(*) FROM (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL
                 GROUP BY customer_id HAVING count(*) >= 2)) AS BIGINT) AS duplicated_keys
    UNION ALL
    SELECT 'dim_calendar', 'day_id',
           CAST((SELECT count(*) FROM dim_calendar) AS BIGINT),
           CAST((SELECT count(DISTINCT day_id) FROM dim_calendar) AS BIGINT),
           CAST((SELECT count(*) FROM (SELECT day_id FROM dim_calendar WHERE day_id IS NOT NULL
                 GROUP BY day_id HAVING count(*) >= 2)) AS BIGINT))"""

# --- hierarchy validation --------------------------------------------------

VALIDATE_PRODUCT_HIERARCHY = _validation("dim_product", "product_id", PRODUCT_LEVELS, "test dim prod")
VALIDATE_CUSTOMER_HIERARCHY = _validation("dim_customer", "customer_id", CUSTOMER_LEVELS, "test dim client")
VALIDATE_PLACE_HIERARCHY = _validation("dim_place", "place_id", PLACE_LEVELS, "test dim lieu")
VALIDATE_CALENDAR_HIERARCHY = _validation("dim_calendar", "day_id", CALENDAR_LEVELS, "test dim temps")

HIERARCHY_EXCEPTION_ROWS = VALIDATE_PRODUCT_HIERARCHY.replace(
    "SELECT DISTINCT 'test dim prod' AS label", ", found AS (\nSELECT DISTINCT 'test dim prod' AS label", 1
) + """)
SELECT * FROM dim_product WHERE CAST(product_id AS VARCHAR) IN (SELECT row_key FROM found)"""

HIERARCHY_PROFILE = _with("dim_product", "dim_customer", "dim_place", "dim_calendar") + "\nUNION ALL ".join(
    [
        _profile("product", "dim_product", "product_id", PRODUCT_LEVELS),
        _profile("customer", "dim_customer", "customer_id", CUSTOMER_LEVELS),
        _profile("place", "dim_place", "place_id", PLACE_LEVELS),
        _profile("calendar", "dim_calendar", "day_id", CALENDAR_LEVELS),
    ]
)

# --- frequent products (exact counts meet the tolerance) --------------------

FREQUENT_PRODUCTS_APPROX = """
SELECT product_id, CAST(count(*) AS BIGINT) AS lines FROM invoice_lines GROUP BY product_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM invoice_lines)"""


def sql_for(name: str) -> str | None:
    """The reference SQL of job ``name``, or None when it has none."""
    return globals().get(name.upper())

# --- stored jobs: row counts of what they store ------------------------------

_STAR_COUNTS = _with("dim_customer", "dim_product", "dim_place", "dim_calendar", "fact") + """
SELECT 'dim_customer' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_place', count(*) FROM dim_place
UNION ALL SELECT 'dim_calendar', count(*) FROM dim_calendar
UNION ALL SELECT 'fact_sales', count(*) FROM fact"""

WAREHOUSE_BUILD = _STAR_COUNTS
WAREHOUSE_REFRESH = _STAR_COUNTS
WAREHOUSE_INCREMENTAL_REFRESH = _STAR_COUNTS

WAREHOUSE_REPORT_RUN = f"""
SELECT 'revenue_by_product' AS report_name, CAST((SELECT count(*) FROM ({REVENUE_BY_PRODUCT})) AS BIGINT) AS rows
UNION ALL SELECT 'revenue_category_month_rollup', (SELECT count(*) FROM ({REVENUE_CATEGORY_MONTH_ROLLUP}))
UNION ALL SELECT 'revenue_rank_by_age_band', (SELECT count(*) FROM ({REVENUE_RANK_BY_AGE_BAND}))
UNION ALL SELECT 'top_products_by_quantity', (SELECT count(*) FROM ({TOP_PRODUCTS_BY_QUANTITY}))"""

MART_REPORT_RUN = f"""
SELECT 'avg_sale_rollup' AS report_name, CAST((SELECT count(*) FROM ({AVG_SALE_ROLLUP})) AS BIGINT) AS rows
UNION ALL SELECT 'avg_sale_cube', (SELECT count(*) FROM ({AVG_SALE_CUBE}))
UNION ALL SELECT 'yearly_rollup_rank', (SELECT count(*) FROM ({YEARLY_ROLLUP_RANK}))
UNION ALL SELECT 'best_product_per_year', (SELECT count(*) FROM ({BEST_PRODUCT_PER_YEAR}))"""

DIMENSION_VALIDATION_RUN = "\nUNION\n".join(
    f"SELECT * FROM ({q})"
    for q in (
        VALIDATE_PRODUCT_HIERARCHY,
        VALIDATE_CUSTOMER_HIERARCHY,
        VALIDATE_PLACE_HIERARCHY,
        VALIDATE_CALENDAR_HIERARCHY,
    )
)

CUSTOMER_SEGMENT_LOOKUP = _with("dim_customer") + """
SELECT DISTINCT customer_id FROM dim_customer WHERE age_band = '30-45 ans' AND sex = 'F'"""

UNRESOLVED_INVOICE_LINES = """
WITH status AS (
    SELECT i.invoice_id,
           bool_or(i.invoice_date IS NOT NULL) AS dated,
           bool_or(i.invoice_date IS NOT NULL
                   AND coalesce(i.customer_id IN (SELECT customer_id FROM customers), false)) AS resolved
    FROM invoices i GROUP BY i.invoice_id)
SELECT l.invoice_id, l.product_id, l.quantity, l.price_id,
       CASE WHEN s.invoice_id IS NULL THEN 'no_invoice'
            WHEN NOT s.dated THEN 'no_dated_invoice'
            WHEN NOT s.resolved THEN 'no_customer'
            WHEN l.product_id NOT IN (SELECT product_id FROM products) THEN 'no_product'
            WHEN l.price_id IS NULL OR l.price_id NOT IN (SELECT price_id FROM prices) THEN 'no_price'
       END AS reason
FROM invoice_lines l LEFT JOIN status s ON l.invoice_id = s.invoice_id
WHERE s.invoice_id IS NULL OR NOT s.dated OR NOT s.resolved
   OR l.product_id NOT IN (SELECT product_id FROM products)
   OR l.price_id IS NULL OR l.price_id NOT IN (SELECT price_id FROM prices)"""

# The raw files already carry the declared types, so only a NULL key can
# send a row to quarantine.
SOURCE_INGEST = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count({k}) AS BIGINT) AS rows_written, CAST(count(*) - count({k}) AS BIGINT) AS rows_quarantined
FROM {t}"""
    for t, k in [
        ("customers", "customer_id"),
        ("products", "product_id"),
        ("prices", "price_id"),
        ("invoices", "invoice_id"),
        ("invoice_lines", "invoice_id"),
    ]
)

# --- streaming jobs: their final results once every row has arrived ---------

STREAMING_FACT_SALES = FACT_SALES
STREAMING_DIM_CUSTOMER = DIM_CUSTOMER

STREAMING_REVENUE_BY_DAY = _with("fact") + """
SELECT day_id, CAST(count(*) AS BIGINT) AS fact_rows, CAST(sum(amount) AS DECIMAL(38,6)) AS revenue
FROM fact GROUP BY day_id"""

INVOICE_UPSERT_STREAM = """
SELECT invoice_id, customer_id, invoice_date, loaded_at FROM (
    SELECT *, row_number() OVER (
        PARTITION BY invoice_id
        ORDER BY loaded_at DESC NULLS LAST, invoice_date DESC NULLS LAST, customer_id DESC NULLS LAST) AS pick
    FROM invoices)
WHERE pick = 1"""

# --- queries of this library beyond the warehouse reports -------------------

REVENUE_RECONCILIATION = _with("fact") + f""", unresolved AS ({UNRESOLVED_INVOICE_LINES})
SELECT 'invoice_lines' AS stage, CAST(count(*) AS BIGINT) AS rows, CAST(NULL AS DECIMAL(38,6)) AS revenue
FROM invoice_lines
UNION ALL SELECT 'unresolved_lines', count(*), NULL FROM unresolved
UNION ALL SELECT 'resolved_lines', count(*), CAST(sum(amount) AS DECIMAL(38,6)) FROM fact_all
UNION ALL SELECT 'fact_sales', count(*), CAST(sum(amount) AS DECIMAL(38,6)) FROM fact
UNION ALL SELECT 'collapsed', (SELECT count(*) FROM fact_all) - (SELECT count(*) FROM fact),
    CAST(coalesce((SELECT sum(amount) FROM fact_all), 0) - coalesce((SELECT sum(amount) FROM fact), 0)
         AS DECIMAL(38,6))"""

# --- studies ------------------------------------------------------------------

PLACE_REVENUE_BY_COUNTRY_CODE = _with("fact", "dim_place") + """, pairs AS (
    SELECT p.country_code, substr(trim(p.country, ' '), 1, 3) AS trimmed_code, f.amount
    FROM fact f JOIN dim_place p ON f.place_id = p.place_id),
trimmed AS (SELECT trimmed_code, sum(amount) AS total FROM pairs GROUP BY trimmed_code)
SELECT p.country_code, p.trimmed_code, CAST(sum(p.amount) AS DECIMAL(38,6)) AS revenue,
       CAST(max(t.total) AS DECIMAL(38,6)) AS trimmed_revenue
FROM pairs p JOIN trimmed t ON p.trimmed_code IS NOT DISTINCT FROM t.trimmed_code
GROUP BY p.country_code, p.trimmed_code"""

CUSTOMER_COHORT_RETENTION = _with("fact", "dim_calendar") + """, active AS (
    SELECT f.customer_id, c.year * 12 + c.month - 1 AS m, f.amount
    FROM fact f JOIN dim_calendar c ON f.day_id = c.day_id),
firsts AS (SELECT customer_id, min(m) AS first FROM active GROUP BY customer_id),
sizes AS (SELECT first, count(*) AS size FROM firsts GROUP BY first)
SELECT CAST(make_date(a.first // 12, a.first % 12 + 1, 1) AS DATE) AS cohort_month,
       CAST(b.m - a.first AS INTEGER) AS months_since, count(DISTINCT b.customer_id) AS customers,
       s.size AS cohort_size, count(DISTINCT b.customer_id) / s.size AS retention,
       CAST(sum(b.amount) AS DECIMAL(38,6)) AS revenue
FROM firsts a JOIN active b ON a.customer_id = b.customer_id JOIN sizes s ON s.first = a.first
GROUP BY a.first, b.m, s.size"""

_PRICED = """SELECT c.customer_id, l.product_id, l.quantity, p.unit_price, p.discount_pct, l.price_id, i.loaded_at, i.invoice_date,
           CAST(dayofyear(i.invoice_date) AS VARCHAR) || '-' || CAST(year(i.invoice_date) AS VARCHAR) AS day_id,
           CAST(l.quantity * p.unit_price * (1 - p.discount_pct * 0.01) AS DECIMAL(38,6)) AS amount,
           CAST((epoch_us(i.invoice_date) - epoch_us(c.birth_date)) // 31557600000000 AS INTEGER) AS age
    FROM invoice_lines l
    JOIN invoices i ON l.invoice_id = i.invoice_id AND i.invoice_date IS NOT NULL
    JOIN customers c ON c.customer_id = i.customer_id
    JOIN prices p ON p.price_id = l.price_id
    WHERE l.product_id IN (SELECT product_id FROM products)"""

PRICE_VERSION_CONFLICTS = f"""WITH priced AS ({_PRICED}),
versions AS (SELECT DISTINCT price_id, unit_price, discount_pct FROM prices WHERE price_id IS NOT NULL),
repeated AS (SELECT price_id, count(*) AS versions FROM versions GROUP BY price_id HAVING count(*) > 1),
single AS (
    SELECT unit_price, discount_pct, min(price_id) AS price_id
    FROM priced GROUP BY customer_id, product_id, day_id, quantity, unit_price, discount_pct, age
    HAVING count(DISTINCT price_id) = 1)
SELECT v.price_id, v.unit_price, v.discount_pct, r.versions, count(s.price_id) AS added_rows
FROM versions v JOIN repeated r ON v.price_id = r.price_id
LEFT JOIN single s ON s.price_id = v.price_id AND s.unit_price IS NOT DISTINCT FROM v.unit_price
    AND s.discount_pct IS NOT DISTINCT FROM v.discount_pct
GROUP BY v.price_id, v.unit_price, v.discount_pct, r.versions"""

LATE_INVOICE_REVENUE_IMPACT = f"""WITH priced AS ({_PRICED}),
rows_of AS (
    SELECT day_id, amount, bool_and(epoch_us(loaded_at) - epoch_us(invoice_date) > 2592000000000) AS late
    FROM priced GROUP BY customer_id, product_id, day_id, quantity, unit_price, discount_pct, age, amount)
SELECT CAST(split_part(day_id, '-', 2) AS INTEGER) AS year,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,6)) AS revenue,
       CAST(coalesce(sum(CASE WHEN NOT late THEN amount END), 0) AS DECIMAL(38,6)) AS on_time_revenue,
       CAST(coalesce(sum(amount), 0) - coalesce(sum(CASE WHEN NOT late THEN amount END), 0) AS DECIMAL(38,6)) AS late_revenue,
       count(CASE WHEN late THEN 1 END) AS late_rows
FROM rows_of GROUP BY 1"""

CUSTOMER_BAND_HISTORY = """WITH people AS (
    SELECT DISTINCT customer_id, sex, birth_date FROM customers
    WHERE customer_id IN (SELECT customer_id FROM invoices WHERE customer_id IS NOT NULL)),
aged AS (
    SELECT p.customer_id, p.sex, p.birth_date, i.invoice_date,
           CAST((epoch_us(i.invoice_date) - epoch_us(p.birth_date)) // 31557600000000 AS INTEGER) AS age
    FROM people p LEFT JOIN invoices i ON i.customer_id = p.customer_id AND i.invoice_date IS NOT NULL),
banded AS (
    SELECT customer_id, sex, birth_date,
           CASE WHEN age < 30 THEN '<30 ans' WHEN age <= 45 THEN '30-45 ans'
                WHEN age <= 60 THEN '46-60 ans' ELSE '>60 ans' END AS age_band, min(invoice_date) AS valid_from
    FROM aged GROUP BY 1, 2, 3, 4)
SELECT *, lead(valid_from) OVER (PARTITION BY customer_id, sex, birth_date ORDER BY valid_from) AS valid_to FROM banded"""

PRODUCTS_BOUGHT_TOGETHER = """WITH items AS (SELECT DISTINCT invoice_id, product_id FROM invoice_lines),
n AS (SELECT count(DISTINCT invoice_id) AS n FROM items),
single AS (SELECT product_id, count(*) AS c FROM items GROUP BY product_id),
pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(*) AS baskets
    FROM items a JOIN items b ON a.invoice_id = b.invoice_id AND a.product_id <> b.product_id GROUP BY 1, 2)
SELECT p.product_id, p.other_product_id, p.baskets, p.baskets / s.c AS confidence,
       (p.baskets / s.c) / (o.c / n.n) AS lift
FROM pairs p JOIN single s ON s.product_id = p.product_id JOIN single o ON o.product_id = p.other_product_id, n
WHERE 1000 * p.baskets >= n.n"""

# --- the sales cube -----------------------------------------------------------

_CUBE_SETS = ", ".join(
    "(" + ", ".join([*["year", "quarter", "month"][:t], *["category", "subcategory"][:p], *["country"][:l]]) + ")"
    for t in range(4) for p in range(3) for l in range(2)
)
_CUBE = _with("fact", "dim_calendar", "dim_product", "dim_place") + """
SELECT CAST(3 - grouping(year) - grouping(quarter) - grouping(month) AS INTEGER) AS time_depth,
       CAST(2 - grouping(category) - grouping(subcategory) AS INTEGER) AS product_depth,
       CAST(1 - grouping(country) AS INTEGER) AS place_depth,
       year, quarter, month, category, subcategory, country, {measures}
FROM fact JOIN dim_calendar USING (day_id) JOIN dim_product USING (product_id) JOIN dim_place USING (place_id)
GROUP BY GROUPING SETS ({sets})"""
SALES_CUBE_BUILD = _CUBE.format(
    measures="CAST(sum(amount) AS DECIMAL(38,6)) AS revenue, CAST(sum(quantity) AS BIGINT) AS quantity, count(*) AS rows",
    sets=_CUBE_SETS,
)
CUSTOMER_REACH_CUBE = _CUBE.format(measures="count(DISTINCT customer_id) AS customers", sets=_CUBE_SETS)

# --- changed dimension rows after the invoices loaded from 2011 on --------------

_DIMENSION_COLUMNS = {
    "dim_product": ("product_id", PRODUCT_LEVELS, "test dim prod"),
    "dim_customer": ("customer_id", CUSTOMER_LEVELS, "test dim client"),
    "dim_place": ("place_id", PLACE_LEVELS, "test dim lieu"),
    "dim_calendar": ("day_id", CALENDAR_LEVELS, "test dim temps"),
}


def _changed_conflicts(dim: str) -> str:
    key, levels, label = _DIMENSION_COLUMNS[dim]
    before = _with(dim).replace("FROM invoices", "FROM earlier_invoices").removeprefix("WITH ")
    after = _with(dim)
    edges = "\nUNION ALL ".join(
        f"SELECT '{c}' AS level, '{p}' AS parent_level, CAST({c} AS VARCHAR) AS child, CAST({p} AS VARCHAR) AS parent, "
        f"CAST({key} AS VARCHAR) AS row_key, {dim} IN (SELECT fresh FROM fresh) AS is_new FROM {dim}"
        for c, p in zip([key, *levels], levels)
    )
    return f"""SELECT '{label}' AS label, row_key, 'CHILD OF' AS relationship, level, parent_level FROM (
{after}, fresh AS (
  SELECT * FROM {dim} EXCEPT
  (WITH earlier_invoices AS (SELECT * FROM invoices WHERE loaded_at < TIMESTAMP '2011-01-01'), {before} SELECT * FROM {dim})),
edges AS ({edges})
SELECT DISTINCT e.row_key, e.level, e.parent_level FROM edges e
JOIN (SELECT level, child FROM edges WHERE child IS NOT NULL AND parent IS NOT NULL
      GROUP BY level, child HAVING count(DISTINCT parent) > 1) USING (level, child)
WHERE is_new)"""


DIMENSION_CHANGE_VALIDATION = "\nUNION ALL\n".join(map(_changed_conflicts, _DIMENSION_COLUMNS))

# --- studies of customers, discounts and changes ---------------------------------

REPURCHASE_CURVE = _with("fact", "dim_calendar") + """, days AS (
    SELECT day_id, make_date(year, 1, 1) + (day_of_year - 1) AS day FROM dim_calendar),
buys AS (SELECT DISTINCT customer_id, day FROM fact JOIN days USING (day_id)),
waits AS (
    SELECT CAST(row_number() OVER own AS INTEGER) AS purchase_number, lead(day) OVER own AS back,
           CAST(coalesce(lead(day) OVER own, (SELECT max(day) FROM days)) - day AS INTEGER) AS days
    FROM buys WINDOW own AS (PARTITION BY customer_id ORDER BY day)),
ended AS (
    SELECT purchase_number, days, count(*) AS returned FROM waits WHERE back IS NOT NULL GROUP BY ALL),
risks AS (
    SELECT e.purchase_number, e.days, e.returned,
           (SELECT count(*) FROM waits w WHERE w.purchase_number = e.purchase_number AND w.days >= e.days) AS at_risk
    FROM ended e)
SELECT purchase_number, days, at_risk, returned,
       product(1 - returned / at_risk) OVER (PARTITION BY purchase_number ORDER BY days) AS still_waiting
FROM risks"""

DISCOUNT_RESPONSE = _with("fact", "dim_product") + """, used AS (
    SELECT product_id, category, CAST(discount_pct AS DOUBLE) AS x, quantity AS y,
           avg(CAST(discount_pct AS DOUBLE)) OVER own AS mx, avg(quantity) OVER own AS my,
           min(discount_pct) OVER own <> max(discount_pct) OVER own AS varied
    FROM fact JOIN dim_product USING (product_id) WHERE quantity > 0 AND discount_pct IS NOT NULL
    WINDOW own AS (PARTITION BY product_id)),
per_product AS (
    SELECT product_id, category, count(*) AS sales,
           CASE WHEN bool_and(varied) THEN sum((x - mx) * (x - mx)) ELSE 0 END AS d,
           CASE WHEN bool_and(varied) THEN sum((x - mx) * (y - my)) ELSE 0 END AS q
    FROM used GROUP BY product_id, category),
effects AS (
    SELECT *, sum(q) OVER same / nullif(sum(d) OVER same, 0) AS category_effect,
           avg(nullif(d, 0)) OVER same AS w
    FROM per_product WINDOW same AS (PARTITION BY category))
SELECT product_id, category, sales, q / nullif(d, 0) AS own_effect, category_effect,
       (q + w * category_effect) / (d + w) AS effect
FROM effects"""

REVENUE_CHANGE_DRIVERS = _with("star") + """, yearly AS (
    SELECT year, coalesce(sum(sale), 0) AS total FROM star GROUP BY year),
growth AS (
    SELECT y.year, CAST(y.total AS DOUBLE) / CAST(p.total AS DOUBLE) AS growth
    FROM yearly y JOIN yearly p ON p.year = y.year - 1 WHERE p.total <> 0),
sides AS (
    SELECT year, region, category, name, sale AS now, 0 AS before FROM star
    UNION ALL SELECT year + 1, region, category, name, 0, sale FROM star),
segments AS (
    SELECT year, region, category, name, grouping(region, category, name) AS grouping_id, count(*) AS n,
           CAST(coalesce(sum(before), 0) AS DECIMAL(38,2)) AS previous_revenue, CAST(coalesce(sum(now), 0) AS DECIMAL(38,2)) AS revenue
    FROM sides GROUP BY GROUPING SETS ((year, region), (year, category), (year, name), (year, region, category),
        (year, region, name), (year, category, name), (year, region, category, name))),
own AS (
    SELECT s.*, CAST(revenue AS DOUBLE) - CAST(previous_revenue AS DOUBLE) * growth AS excess
    FROM segments s JOIN growth USING (year)
    WHERE NOT EXISTS (
        SELECT 1 FROM segments w
        WHERE w.year = s.year AND w.n = s.n AND w.grouping_id <> s.grouping_id AND (w.grouping_id & s.grouping_id) = s.grouping_id
          AND (w.grouping_id & 4 > 0 OR w.region IS NOT DISTINCT FROM s.region)
          AND (w.grouping_id & 2 > 0 OR w.category IS NOT DISTINCT FROM s.category)
          AND (w.grouping_id & 1 > 0 OR w.name IS NOT DISTINCT FROM s.name)))
SELECT year, region, category, name, grouping_id, previous_revenue, revenue, excess,
       CAST(rank() OVER (PARTITION BY year ORDER BY abs(excess) DESC) AS INTEGER) AS rank
FROM own QUALIFY rank <= 10"""

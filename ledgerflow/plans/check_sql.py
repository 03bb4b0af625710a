"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each constant is a self-contained query over the input tables registered as
views under their table names, independent of the session time zone. The
tests compare every job with its statement here; they are written the plain
way (whole-table windows, direct joins) because they only need to be right,
not to scale.

DuckDB reads JSON numbers as doubles, so exact decimals and epoch seconds
are taken from the raw number text in the value.
"""

from __future__ import annotations

from ledgerflow.functions.codec import INT, MONEY, STRING, TIMESTAMP, RecordSpec
from ledgerflow.records import CUSTOMER, CUSTOMER_FILE, PRODUCT, SALE, SALESPERSON, SALESPERSON_POLL

_NUMERIC = "('BIGINT','UBIGINT','DOUBLE')"


def _field(doc: str, name: str, kind: str) -> tuple[str, str]:
    """(typed expression, conversion-ok expression) of one JSON field of ``doc``."""
    path = f"'$.{name}'"
    jtype = f"json_type({doc}, {path})"
    text = f"json_extract_string({doc}, {path})"
    number = rf"""NULLIF(regexp_extract({doc}, '"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1), '')"""
    if kind == STRING:
        typed = text
    elif kind == INT:
        typed = f"CASE WHEN {jtype} IN ('BIGINT','UBIGINT') THEN TRY_CAST({number} AS INTEGER) END"
    elif kind == MONEY:
        typed = (
            f"CASE WHEN {jtype} IN {_NUMERIC} THEN TRY_CAST({number} AS DECIMAL(19,4)) "
            f"WHEN {jtype} = 'VARCHAR' THEN TRY_CAST({text} AS DECIMAL(19,4)) END"
        )
    elif kind == TIMESTAMP:
        typed = (
            f"CASE WHEN {jtype} IN {_NUMERIC} THEN "
            f"make_timestamp(CAST(floor(CAST({number} AS DECIMAL(38,9)) * 1000000) AS BIGINT)) "
            f"WHEN {jtype} = 'VARCHAR' THEN timezone('UTC', TRY_CAST({text} AS TIMESTAMPTZ)) END"
        )
    else:
        raise ValueError(kind)
    present = f"({jtype} IS NOT NULL AND {jtype} <> 'NULL')"
    return typed, f"(NOT {present} OR ({typed}) IS NOT NULL)"


def decoded(doc: str, spec: RecordSpec) -> tuple[list[str], str]:
    """Typed select items and the strict-validity predicate of a JSON object column ``doc``."""
    allowed = ", ".join(f"'{n}'" for n in spec.json_names)
    keys = f"json_keys({doc})"
    checks = [
        f"json_valid({doc})",
        f"json_type({doc}) = 'OBJECT'",
        f"len(list_distinct({keys})) = len({keys})",
        f"list_has_all([{allowed}], {keys})",
    ]
    items = []
    for name, col, kind in spec.fields:
        typed, ok = _field(doc, name, kind)
        items.append(f"CASE WHEN json_valid({doc}) THEN {typed} END AS {col}")
        checks.append(ok)
        if name in spec.required:
            checks.append(f"coalesce(json_type({doc}, '$.{name}'), 'NULL') <> 'NULL'")
    valid = "CASE WHEN json_valid(" + doc + ") THEN (" + " AND ".join(checks[1:]) + ") ELSE FALSE END"
    return items, valid


def _log_records(table: str, spec: RecordSpec) -> str:
    items, valid = decoded("value", spec)
    return (
        'SELECT "partition", "offset", key, value, timezone(\'UTC\', record_ts) AS record_ts, '
        f"value IS NULL AS is_tombstone, coalesce({valid}, FALSE) AS is_valid, {', '.join(items)} FROM {table}"
    )


SALE_FIELDS = ", ".join(SALE.columns)

# Every sale-log record with validity and typed fields.
SALE_RECORDS = _log_records("sale_log", SALE)

QUARANTINED_SALE_RECORDS = f"""
SELECT "partition", "offset", record_ts, key, value FROM ({SALE_RECORDS}) WHERE NOT is_tombstone AND NOT is_valid
"""

DECODED_SALES = f"""
SELECT "partition", "offset", record_ts, {SALE_FIELDS} FROM ({SALE_RECORDS}) WHERE is_valid
"""


def _versions(table: str, spec: RecordSpec) -> str:
    attrs = ", ".join(spec.columns[1:])
    return f"""
SELECT key, "partition", "offset", record_ts, is_tombstone AS is_deleted, {attrs},
       record_ts AS valid_from,
       lead(record_ts) OVER (PARTITION BY key ORDER BY record_ts, "partition", "offset") AS valid_to
FROM ({_log_records(table, spec)}) WHERE is_tombstone OR is_valid
"""


CUSTOMER_VERSIONS = _versions("customer_log", CUSTOMER)
PRODUCT_VERSIONS = _versions("product_log", PRODUCT)
SALESPERSON_VERSIONS = _versions("salesperson_log", SALESPERSON)


def _current(versions: str, spec: RecordSpec) -> str:
    attrs = ", ".join(spec.columns[1:])
    return f"""
SELECT key AS {spec.columns[0]}, {attrs} FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY record_ts DESC, "partition" DESC, "offset" DESC) AS rn
  FROM ({versions})) WHERE rn = 1 AND NOT is_deleted
"""


CURRENT_CUSTOMERS = _current(CUSTOMER_VERSIONS, CUSTOMER)
CURRENT_PRODUCTS = _current(PRODUCT_VERSIONS, PRODUCT)
CURRENT_SALESPEOPLE = _current(SALESPERSON_VERSIONS, SALESPERSON)

DIMENSION_VERSIONS = f"""
SELECT 'customer' AS dimension, "partition", "offset", key, is_deleted, valid_from, valid_to FROM ({CUSTOMER_VERSIONS})
UNION ALL
SELECT 'product', "partition", "offset", key, is_deleted, valid_from, valid_to FROM ({PRODUCT_VERSIONS})
UNION ALL
SELECT 'salesperson', "partition", "offset", key, is_deleted, valid_from, valid_to FROM ({SALESPERSON_VERSIONS})
"""

# Sales with the dimension versions visible at their arrival, plus lateness.
ENRICHED_FULL = f"""
SELECT s."partition", s."offset", s.record_ts, s.sale_id, s.customer_id, s.product_id, s.salesperson_id,
       s.quantity, s.unit_price, s.total_amount, s.sale_date, s.channel, s.data_source AS sale_data_source,
       c.name AS customer_name, c.segment AS customer_segment, c.region AS customer_region,
       c.data_source AS customer_data_source,
       p.name AS product_name, p.category AS product_category, p.data_source AS product_data_source,
       sp.name AS salesperson_name, sp.city AS salesperson_city, sp.country AS salesperson_country,
       sp.data_source AS salesperson_data_source,
       (c.name IS NOT NULL AND p.name IS NOT NULL) AS accepted,
       c.key IS NOT NULL AS customer_matched, p.key IS NOT NULL AS product_matched,
       sp.key IS NOT NULL AS salesperson_matched, p.price AS product_price,
       s.clock_ts, time_bucket(INTERVAL 5 MINUTE, s.record_ts) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, s.record_ts) + INTERVAL 5 MINUTE AS window_end
FROM (
  SELECT *, max(record_ts) OVER (PARTITION BY "partition" ORDER BY "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock_ts
  FROM ({SALE_RECORDS})
) s
LEFT JOIN ({CUSTOMER_VERSIONS}) c ON NOT c.is_deleted AND c.key = s.customer_id
  AND c.valid_from <= s.record_ts AND (c.valid_to IS NULL OR s.record_ts < c.valid_to)
LEFT JOIN ({PRODUCT_VERSIONS}) p ON NOT p.is_deleted AND p.key = s.product_id
  AND p.valid_from <= s.record_ts AND (p.valid_to IS NULL OR s.record_ts < p.valid_to)
LEFT JOIN ({SALESPERSON_VERSIONS}) sp ON NOT sp.is_deleted AND sp.key = s.salesperson_id
  AND sp.valid_from <= s.record_ts AND (sp.valid_to IS NULL OR s.record_ts < sp.valid_to)
WHERE s.is_valid
"""

ENRICHED_COLUMNS = (
    '"partition", "offset", record_ts, sale_id, customer_id, product_id, salesperson_id, quantity, unit_price, '
    "total_amount, sale_date, channel, sale_data_source, customer_name, customer_segment, customer_region, "
    "customer_data_source, product_name, product_category, product_data_source, salesperson_name, "
    "salesperson_city, salesperson_country, salesperson_data_source, accepted"
)

ENRICHED_SALES = f"SELECT {ENRICHED_COLUMNS} FROM ({ENRICHED_FULL})"

LATE_SALE_RECORDS = f"""
SELECT "partition", "offset", sale_id, record_ts, window_start, window_end, clock_ts
FROM ({ENRICHED_FULL}) WHERE clock_ts >= window_end
"""


def _counted(grace_minutes: int = 0) -> str:
    return (
        f"SELECT * FROM ({ENRICHED_FULL}) WHERE accepted AND "
        f"(clock_ts IS NULL OR clock_ts < window_end + INTERVAL {grace_minutes} MINUTE)"
    )


def _aov(rev: str, n: str) -> str:
    """Half-up average to four places, exact, in integers."""
    return (
        f"CAST(CAST(sign({rev}) * ((2 * CAST(abs({rev}) * 10000 AS HUGEINT) + {n}) // (2 * {n})) AS DECIMAL(38,0))"
        f" * 0.0001 AS DECIMAL(29,4))"
    )


def _dimension_totals(source: str, time_col: str, width: str, dims: dict[str, str]) -> str:
    parts = [
        f"SELECT '{d}' AS dimension, {c} AS key, time_bucket(INTERVAL {width}, {time_col}) AS window_start, "
        f"total_amount, quantity FROM ({source}) WHERE {c} IS NOT NULL"
        for d, c in dims.items()
    ]
    return f"""
SELECT dimension, key, window_start, window_start + INTERVAL {width} AS window_end,
       count(*) AS total_sales, CAST(sum(total_amount) AS DECIMAL(29,4)) AS total_revenue,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       {_aov("sum(total_amount)", "count(*)")} AS average_order_value
FROM ({" UNION ALL ".join(parts)}) GROUP BY dimension, key, window_start
"""


_DIMS = {"region": "customer_region", "segment": "customer_segment", "category": "product_category", "channel": "channel"}

WINDOW_SALES_BY_DIMENSION = _dimension_totals(_counted(0), "record_ts", "5 MINUTE", _DIMS)
WINDOW_SALES_WITH_GRACE = _dimension_totals(_counted(10), "record_ts", "5 MINUTE", _DIMS)
HOURLY_SALES_BY_DIMENSION = _dimension_totals(_counted(0), "record_ts", "1 HOUR", _DIMS)
SALES_BY_REGION = _dimension_totals(f"SELECT * FROM ({ENRICHED_FULL}) WHERE accepted", "sale_date", "5 MINUTE", {"region": "customer_region"})
SALES_BY_SEGMENT = _dimension_totals(f"SELECT * FROM ({ENRICHED_FULL}) WHERE accepted", "sale_date", "5 MINUTE", {"segment": "customer_segment"})
SALES_BY_CATEGORY = _dimension_totals(f"SELECT * FROM ({ENRICHED_FULL}) WHERE accepted", "sale_date", "5 MINUTE", {"category": "product_category"})
SALES_BY_CHANNEL = _dimension_totals(f"SELECT * FROM ({ENRICHED_FULL}) WHERE accepted", "sale_date", "5 MINUTE", {"channel": "channel"})

WINDOW_SALES_BY_CITY = f"""
SELECT salesperson_city AS city, salesperson_country AS country, window_start, window_end,
       count(*) AS sales_count, CAST(sum(total_amount) AS DECIMAL(29,4)) AS total_revenue,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM ({_counted(0)}) WHERE salesperson_city IS NOT NULL AND salesperson_country IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

WINDOW_SALES_BY_SALESPERSON = f"""
SELECT salesperson_id, window_start, window_end,
       arg_max(salesperson_name, (record_ts, "partition", "offset")) AS salesperson_name,
       arg_max(salesperson_city, (record_ts, "partition", "offset")) AS city,
       arg_max(salesperson_country, (record_ts, "partition", "offset")) AS country,
       count(*) AS sales_count, CAST(sum(total_amount) AS DECIMAL(29,4)) AS total_revenue,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM ({_counted(0)}) WHERE salesperson_id IS NOT NULL
GROUP BY 1, 2, 3
"""

WINDOW_UPDATE_REPLAY = f"""
SELECT "partition", "offset", channel, window_start,
       count(*) OVER w AS running_sales,
       CAST(sum(total_amount) OVER w AS DECIMAL(29,4)) AS running_revenue,
       CAST(sum(quantity) OVER w AS BIGINT) AS running_quantity
FROM ({_counted(0)}) WHERE channel IS NOT NULL
WINDOW w AS (PARTITION BY channel, window_start ORDER BY record_ts, "partition", "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

_AS_OF = "TIMESTAMP '2026-04-01 00:00:00'"


def _board(windows: str, keys: list[str], carry: list[str], limit: int) -> str:
    key_list = ", ".join(keys)
    carry_list = "".join(f", {c}" for c in carry)
    return f"""
SELECT row_number() OVER (ORDER BY sales_count DESC, total_revenue DESC, {key_list}) AS rank, *
FROM (
  SELECT {key_list}{carry_list}, sales_count, total_revenue FROM (
    SELECT *, row_number() OVER (PARTITION BY {key_list} ORDER BY sales_count DESC, window_start) AS rn
    FROM ({windows})
    WHERE window_start BETWEEN {_AS_OF} - INTERVAL 30 DAY AND {_AS_OF}
  ) WHERE rn = 1
  ORDER BY sales_count DESC, total_revenue DESC, {key_list} LIMIT {limit}
)
"""


def _city_board(limit: int) -> str:
    return f"""SELECT rank, city, country, sales_count AS total_sales, total_revenue
FROM ({_board(WINDOW_SALES_BY_CITY, ["city", "country"], [], limit)})"""


def _salesperson_board(limit: int) -> str:
    return f"""SELECT rank, salesperson_id, salesperson_name, city, country, sales_count AS total_sales, total_revenue
FROM ({_board(WINDOW_SALES_BY_SALESPERSON, ["salesperson_id"], ["salesperson_name", "city", "country"], limit)})"""


TOP_CITIES = _city_board(10)
TOP_CITIES_IN_COUNTRY = f"SELECT * FROM ({_city_board(1000)}) WHERE lower(country) = lower('france') ORDER BY rank LIMIT 10"
CITY_STATS = (
    f"SELECT * FROM ({_city_board(1000)}) WHERE lower(country) = lower('FRANCE') AND lower(city) = lower('Lyon') "
    "ORDER BY rank LIMIT 1"
)
TOP_SALESPEOPLE = _salesperson_board(10)
TOP_SALESPEOPLE_IN_COUNTRY = (
    f"SELECT * FROM ({_salesperson_board(1000)}) WHERE lower(country) = lower('TÜRKIYE') ORDER BY rank LIMIT 10"
)
TOP_SALESPEOPLE_IN_CITY = (
    f"SELECT * FROM ({_salesperson_board(1000)}) WHERE lower(country) = lower('SWITZERLAND') "
    "AND lower(city) = lower('zürich') ORDER BY rank LIMIT 10"
)
SALESPERSON_STATS = f"SELECT * FROM ({_salesperson_board(1000)}) WHERE salesperson_id = 'SP00003'"

_ACCEPTED = f"SELECT * FROM ({ENRICHED_FULL}) WHERE accepted"

TOP_CUSTOMERS = f"""
SELECT row_number() OVER (ORDER BY total_revenue DESC, total_sales DESC, customer_id) AS rank, * FROM (
  SELECT customer_id, arg_max(customer_name, (record_ts, "partition", "offset")) AS customer_name,
         count(*) AS total_sales, CAST(sum(total_amount) AS DECIMAL(29,4)) AS total_revenue
  FROM ({_ACCEPTED}) GROUP BY customer_id
  ORDER BY total_revenue DESC, total_sales DESC, customer_id LIMIT 10)
"""

TOP_PRODUCTS = f"""
SELECT row_number() OVER (ORDER BY total_sales DESC, total_revenue DESC, product_id) AS rank, * FROM (
  SELECT product_id, count(*) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
         CAST(sum(total_amount) AS DECIMAL(29,4)) AS total_revenue
  FROM ({_ACCEPTED}) GROUP BY product_id
  ORDER BY total_sales DESC, total_revenue DESC, product_id LIMIT 10)
"""

CUSTOMER_PURCHASE_SUMMARY = f"""
SELECT customer_id, count(*) AS sales_count, CAST(sum(total_amount) AS DECIMAL(29,4)) AS total_revenue,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, min(sale_date) AS first_purchase,
       max(sale_date) AS last_purchase, count(DISTINCT product_id) AS distinct_products
FROM ({_ACCEPTED}) GROUP BY customer_id
"""

SALES_BY_REGION_AND_SEGMENT = f"""
SELECT CASE grouping(customer_region, customer_segment) WHEN 0 THEN 'region_segment' WHEN 1 THEN 'region'
            WHEN 2 THEN 'segment' ELSE 'all' END AS level,
       customer_region, customer_segment, count(*) AS sales_count,
       CAST(sum(total_amount) AS DECIMAL(29,4)) AS total_revenue, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM ({_ACCEPTED}) GROUP BY CUBE (customer_region, customer_segment)
"""

REJECTED_SALES_BY_HOUR = f"""
SELECT time_bucket(INTERVAL 1 HOUR, record_ts) AS hour_start, count(*) AS sales,
       count(*) FILTER (WHERE NOT accepted) AS rejected,
       CAST(count(*) FILTER (WHERE NOT accepted) AS DOUBLE) / count(*) AS rejected_share
FROM ({ENRICHED_FULL}) GROUP BY 1
"""

UNMATCHED_KEYS = f"""
SELECT dimension, key, count(*) AS sales_count, min(record_ts) AS first_record_ts FROM (
  SELECT 'customer' AS dimension, customer_id AS key, record_ts FROM ({ENRICHED_FULL})
    WHERE customer_id IS NOT NULL AND NOT customer_matched
  UNION ALL SELECT 'product', product_id, record_ts FROM ({ENRICHED_FULL})
    WHERE product_id IS NOT NULL AND NOT product_matched
  UNION ALL SELECT 'salesperson', salesperson_id, record_ts FROM ({ENRICHED_FULL})
    WHERE salesperson_id IS NOT NULL AND NOT salesperson_matched
) GROUP BY 1, 2
"""

PRICE_MISMATCH_SALES = f"""
SELECT "partition", "offset", sale_id, product_id, unit_price, product_price AS catalogue_price,
       CAST(unit_price - product_price AS DECIMAL(19,4)) AS difference
FROM ({ENRICHED_FULL}) WHERE product_price IS NOT NULL AND unit_price IS NOT NULL AND unit_price <> product_price
"""

SALES_WITHOUT_LOCATION = f"""
SELECT "partition", "offset", sale_id, salesperson_id,
       CASE WHEN salesperson_id IS NULL THEN 'no_salesperson'
            WHEN NOT salesperson_matched THEN 'unknown_salesperson' ELSE 'no_location' END AS reason
FROM ({ENRICHED_FULL}) WHERE accepted AND (salesperson_city IS NULL OR salesperson_country IS NULL)
"""

DEAD_LETTER_COUNTS = f"""
SELECT CASE WHEN customer_name IS NULL AND product_name IS NULL THEN 'both'
            WHEN customer_name IS NULL THEN 'customer' ELSE 'product' END AS cause,
       count(*) AS sales_count, count(DISTINCT sale_id) AS distinct_sales
FROM ({ENRICHED_FULL}) WHERE NOT accepted GROUP BY 1
"""

REPROCESS_DEAD_LETTERS = f"""
SELECT d."partition", d."offset", d.sale_id, c.name AS customer_name, c.segment AS customer_segment,
       c.region AS customer_region, p.name AS product_name, p.category AS product_category,
       sp.name AS salesperson_name, sp.city AS salesperson_city, sp.country AS salesperson_country
FROM ({ENRICHED_FULL}) d
LEFT JOIN ({CURRENT_CUSTOMERS}) c ON c.customer_id = d.customer_id
LEFT JOIN ({CURRENT_PRODUCTS}) p ON p.product_id = d.product_id
LEFT JOIN ({CURRENT_SALESPEOPLE}) sp ON sp.salesperson_id = d.salesperson_id
WHERE NOT d.accepted AND c.name IS NOT NULL AND p.name IS NOT NULL
"""

AMOUNT_CHECK_SALES = f"""
SELECT "partition", "offset", sale_id, quantity, unit_price, total_amount,
       CAST(quantity * unit_price AS DECIMAL(30,4)) AS expected_amount,
       CAST(total_amount - quantity * unit_price AS DECIMAL(31,4)) AS difference
FROM ({DECODED_SALES}) WHERE unit_price IS NOT NULL AND total_amount <> quantity * unit_price
"""

DUPLICATE_SALE_RECORDS = f"""
SELECT sale_id, count(*) AS copies,
       count(DISTINCT (customer_id, product_id, salesperson_id, quantity, unit_price, total_amount,
                       sale_date, channel, data_source)) = 1 AS identical,
       min(record_ts) AS first_record_ts, max(record_ts) AS last_record_ts
FROM ({DECODED_SALES}) GROUP BY sale_id HAVING count(*) >= 2
"""

DISTINCT_SALES = f"""
SELECT "partition", "offset", record_ts, {SALE_FIELDS} FROM (
  SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY record_ts, "partition", "offset") AS rn
  FROM ({DECODED_SALES})) WHERE rn = 1
"""


def _validation(log: str, spec: RecordSpec) -> str:
    return f"""
SELECT '{log}' AS log, count(*) AS records, count(*) FILTER (WHERE is_tombstone) AS tombstones,
       count(*) FILTER (WHERE is_valid) AS valid,
       count(*) - count(*) FILTER (WHERE is_tombstone) - count(*) FILTER (WHERE is_valid) AS invalid,
       count(DISTINCT key) AS distinct_keys
FROM ({_log_records(log, spec)})
"""


LOG_VALIDATION_SUMMARY = " UNION ALL ".join(
    _validation(log, spec)
    for log, spec in (
        ("sale_log", SALE),
        ("customer_log", CUSTOMER),
        ("product_log", PRODUCT),
        ("salesperson_log", SALESPERSON),
    )
)

PRODUCT_PRICE_HISTORY = f"""
SELECT key AS product_id, "partition", "offset", record_ts AS changed_at, prev AS old_price, price AS new_price FROM (
  SELECT *, lag(price) OVER w AS prev, row_number() OVER w AS n
  FROM ({PRODUCT_VERSIONS}) WHERE NOT is_deleted
  WINDOW w AS (PARTITION BY key ORDER BY record_ts, "partition", "offset"))
WHERE n > 1 AND price IS DISTINCT FROM prev
"""

SALESPERSON_CITY_CHANGES = f"""
SELECT key AS salesperson_id, "partition", "offset", record_ts AS changed_at, old_city, old_country,
       city AS new_city, country AS new_country FROM (
  SELECT *, lag(city) OVER w AS old_city, lag(country) OVER w AS old_country, row_number() OVER w AS n
  FROM ({SALESPERSON_VERSIONS}) WHERE NOT is_deleted
  WINDOW w AS (PARTITION BY key ORDER BY record_ts, "partition", "offset"))
WHERE n > 1 AND (city IS DISTINCT FROM old_city OR country IS DISTINCT FROM old_country)
"""

SALESPEOPLE_BY_CITY = f"SELECT * FROM ({CURRENT_SALESPEOPLE}) WHERE lower(city) = lower('paris') ORDER BY salesperson_id LIMIT 10"
SALESPEOPLE_BY_COUNTRY = (
    f"SELECT * FROM ({CURRENT_SALESPEOPLE}) WHERE lower(country) = lower('portugal') ORDER BY salesperson_id LIMIT 10"
)
SALESPERSON_BY_ID = f"SELECT * FROM ({CURRENT_SALESPEOPLE}) WHERE salesperson_id = 'SP00007'"
LIST_SALESPEOPLE = f"SELECT * FROM ({CURRENT_SALESPEOPLE}) ORDER BY salesperson_id LIMIT 100"
SALESPERSON_ROSTER_SUMMARY = f"""
SELECT count(*) AS salesperson_count, coalesce(min(salesperson_id), 'N/A') AS first_id,
       coalesce(max(salesperson_id), 'N/A') AS last_id FROM ({CURRENT_SALESPEOPLE})
"""

ENRICH_OUTBOX_SNAPSHOT = f"""
SELECT s.sale_id, s.customer_id, s.product_id, s.salesperson_id, s.quantity, s.unit_price, s.total_amount,
       timezone('UTC', s.sale_date) AS sale_date, s.channel, timezone('UTC', s.created_at) AS created_at,
       c.name AS customer_name, c.segment AS customer_segment, c.region AS customer_region,
       p.name AS product_name, p.category AS product_category,
       sp.name AS salesperson_name, sp.city AS salesperson_city, sp.country AS salesperson_country,
       (c.name IS NOT NULL AND p.name IS NOT NULL) AS accepted
FROM sale_outbox s
LEFT JOIN ({CURRENT_CUSTOMERS}) c ON c.customer_id = s.customer_id
LEFT JOIN ({CURRENT_PRODUCTS}) p ON p.product_id = s.product_id
LEFT JOIN ({CURRENT_SALESPEOPLE}) sp ON sp.salesperson_id = s.salesperson_id
"""

BACKLOG_STATUS = """
SELECT 'products' AS entity, count(*) AS total_rows, count(*) FILTER (WHERE NOT processed) AS pending_rows
FROM product_outbox
UNION ALL
SELECT 'sales', count(*), count(*) FILTER (WHERE NOT processed) FROM sale_outbox
"""

PUBLISH_PENDING_PRODUCTS = """
SELECT product_id, name, category, price, manufacturer, timezone('UTC', created_at) AS created_at,
       'DATABASE' AS data_source
FROM product_outbox WHERE NOT processed ORDER BY created_at, product_id LIMIT 100
"""

PUBLISH_PENDING_SALES = """
SELECT sale_id, customer_id, product_id, salesperson_id, quantity, unit_price, total_amount,
       timezone('UTC', sale_date) AS sale_date, channel, 'DATABASE' AS data_source
FROM sale_outbox WHERE NOT processed ORDER BY created_at, sale_id LIMIT 100
"""


def _drain(table: str, id_col: str, prefix: str) -> str:
    return f"""
SELECT poll_number, count(*) AS rows, arg_min({id_col}, (created_at, {id_col})) AS first_{prefix}_id,
       arg_max({id_col}, (created_at, {id_col})) AS last_{prefix}_id,
       min(created_at) AS oldest_created_at, max(created_at) AS newest_created_at
FROM (
  SELECT {id_col}, timezone('UTC', created_at) AS created_at,
         (row_number() OVER (ORDER BY created_at, {id_col}) - 1) // 100 + 1 AS poll_number
  FROM {table} WHERE NOT processed)
GROUP BY poll_number
"""


DRAIN_PRODUCT_BACKLOG = _drain("product_outbox", "product_id", "product")
DRAIN_SALE_BACKLOG = _drain("sale_outbox", "sale_id", "sale")


def _document_array(table: str, doc: str, where: str, spec: RecordSpec, keep: str) -> str:
    """Rows of a JSON-array document column whose every element is a valid ``spec`` object."""
    items, valid = decoded("e", spec)
    return f"""
WITH docs AS (
  SELECT {keep}, CASE WHEN starts_with({doc}, chr(65279)) THEN substr({doc}, 2) ELSE {doc} END AS body
  FROM {table} WHERE {where}
), arr AS (
  SELECT {keep}, CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
                      THEN CAST(json_extract(body, '$[*]') AS VARCHAR[]) END AS elems
  FROM docs
), elems AS (
  SELECT {keep}, e, pos - 1 AS position, coalesce({valid}, FALSE) AS ok, {', '.join(items)}
  FROM arr, unnest(elems) WITH ORDINALITY AS u(e, pos)
), good AS (
  SELECT {keep} FROM arr WHERE elems IS NOT NULL
  EXCEPT SELECT {keep} FROM elems WHERE NOT ok
)
"""


_CUSTOMER_FILE_WHERE = "regexp_matches(file_name, '^(?i)customer.*\\.json$')"

_FILES = _document_array("customer_files", "content", _CUSTOMER_FILE_WHERE, CUSTOMER_FILE, "file_name")

INGEST_CUSTOMER_FILES = (
    _FILES
    + """
SELECT file_name, CAST(position AS INTEGER) AS position, customer_id, name, email, segment, region, created_at,
       'FILE_SYSTEM' AS data_source
FROM elems WHERE file_name IN (SELECT file_name FROM good)
"""
)

CUSTOMER_FILE_OUTCOMES = (
    _FILES
    + """
SELECT f.file_name, timezone('UTC', f.modified_at) AS modified_at,
       CASE WHEN g.file_name IS NULL THEN 'rejected' ELSE 'ingested' END AS status,
       CASE WHEN g.file_name IS NULL THEN 0 ELSE len(a.elems) END AS records
FROM customer_files f JOIN arr a USING (file_name) LEFT JOIN good g USING (file_name)
"""
)

_POLLS = _document_array(
    "salesperson_polls", "body", "status_code = 200 AND body IS NOT NULL", SALESPERSON_POLL, "poll_id"
)

INGEST_SALESPERSON_POLLS = (
    _POLLS
    + """
SELECT e.poll_id, timezone('UTC', p.polled_at) AS polled_at, CAST(e.position AS INTEGER) AS position,
       e.salesperson_id, e.name, e.email, e.city, e.country, e.created_at, 'WEB_SERVICE' AS data_source
FROM elems e JOIN salesperson_polls p USING (poll_id) WHERE e.poll_id IN (SELECT poll_id FROM good)
"""
)

SALESPERSON_POLL_OUTCOMES = (
    _POLLS
    + """
SELECT p.poll_id, timezone('UTC', p.polled_at) AS polled_at,
       CASE WHEN p.status_code IS NULL THEN 'timeout' WHEN p.status_code <> 200 THEN 'http_error'
            WHEN g.poll_id IS NULL THEN 'bad_body' ELSE 'ok' END AS outcome,
       CASE WHEN g.poll_id IS NULL THEN 0 ELSE len(a.elems) END AS records
FROM salesperson_polls p LEFT JOIN arr a USING (poll_id) LEFT JOIN good g USING (poll_id)
"""
)

CUSTOMER_DIMENSION_UPSERT = (
    _FILES
    + f"""
, versions AS (
  SELECT key AS customer_id, name, email, segment, region, created_at, is_deleted, record_ts AS t, 0 AS src,
         "partition" AS p, "offset" AS o, NULL::VARCHAR AS f, NULL::BIGINT AS i
  FROM ({CUSTOMER_VERSIONS})
  UNION ALL
  SELECT e.customer_id, e.name, e.email, e.segment, e.region, e.created_at, FALSE,
         timezone('UTC', cf.modified_at), 1, NULL, NULL, e.file_name, e.position
  FROM elems e JOIN customer_files cf USING (file_name) WHERE e.file_name IN (SELECT file_name FROM good)
)
SELECT customer_id, name, email, segment, region, created_at, 'FILE_SYSTEM' AS data_source, t AS updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY t DESC, src DESC, p DESC, o DESC, f DESC, i DESC) AS rn
  FROM versions WHERE customer_id IS NOT NULL)
WHERE rn = 1 AND NOT is_deleted
"""
)

SALESPERSON_SNAPSHOT_DIFF = f"""
WITH recs AS ({INGEST_SALESPERSON_POLLS}),
roster AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY poll_id, salesperson_id ORDER BY position DESC) AS rn
                 FROM recs) WHERE rn = 1
),
pairs AS (
  SELECT poll_id, lag(poll_id) OVER (ORDER BY polled_at, poll_id) AS prev
  FROM ({SALESPERSON_POLL_OUTCOMES}) WHERE outcome = 'ok'
),
cur AS (SELECT r.* FROM roster r JOIN pairs p USING (poll_id) WHERE p.prev IS NOT NULL),
old AS (SELECT p.poll_id, r.salesperson_id, r.name, r.email, r.city, r.country, r.created_at
        FROM pairs p JOIN roster r ON r.poll_id = p.prev)
SELECT coalesce(c.poll_id, o.poll_id) AS poll_id, coalesce(c.salesperson_id, o.salesperson_id) AS salesperson_id,
       CASE WHEN o.salesperson_id IS NULL THEN 'added' WHEN c.salesperson_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change
FROM cur c FULL JOIN old o ON c.poll_id = o.poll_id AND c.salesperson_id = o.salesperson_id
WHERE o.salesperson_id IS NULL OR c.salesperson_id IS NULL
   OR c.name IS DISTINCT FROM o.name OR c.email IS DISTINCT FROM o.email OR c.city IS DISTINCT FROM o.city
   OR c.country IS DISTINCT FROM o.country OR c.created_at IS DISTINCT FROM o.created_at
"""

LATE_SALES_BY_PARTITION = f"""
SELECT "partition", time_bucket(INTERVAL 1 HOUR, record_ts) AS hour_start, count(*) AS sales,
       count(*) FILTER (WHERE clock_ts >= window_end) AS late_sales,
       max((epoch_us(clock_ts) - epoch_us(record_ts)) / 1000000.0) FILTER (WHERE clock_ts >= window_end)
           AS max_behind_seconds
FROM ({ENRICHED_FULL}) GROUP BY 1, 2
"""

SALESPERSON_LEADERBOARD_HISTORY = f"""
SELECT day, rank, salesperson_id, sales_count AS total_sales, total_revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY sales_count DESC, total_revenue DESC, salesperson_id) AS rank
  FROM (
    SELECT *, row_number() OVER (PARTITION BY day, salesperson_id ORDER BY sales_count DESC, window_start) AS rn
    FROM (SELECT *, CAST(window_start AS DATE) AS day FROM ({WINDOW_SALES_BY_SALESPERSON}))
  ) WHERE rn = 1
) WHERE rank <= 10
"""

CUSTOMER_CHURN_SIGNAL = f"""
WITH weekly AS (
  SELECT customer_id, CAST(date_trunc('week', record_ts) AS DATE) AS week, count(*) AS purchases,
         max(record_ts) AS last_ts
  FROM ({_ACCEPTED}) GROUP BY 1, 2
), last_complete AS (
  SELECT CAST(max(week) - INTERVAL 7 DAY AS DATE) AS last_week FROM weekly
), grid AS (
  SELECT f.customer_id, CAST(g.week AS DATE) AS week
  FROM (SELECT customer_id, min(week) AS first_week FROM weekly GROUP BY 1) f, last_complete l,
       LATERAL generate_series(f.first_week, l.last_week, INTERVAL 7 DAY) AS g(week)
  WHERE f.first_week <= l.last_week
), series AS (
  SELECT g.customer_id, g.week, coalesce(w.purchases, 0) AS purchases, w.last_ts,
         row_number() OVER (PARTITION BY g.customer_id ORDER BY g.week) AS i
  FROM grid g LEFT JOIN weekly w USING (customer_id, week)
), runs AS (
  SELECT *, i - coalesce(max(CASE WHEN purchases = 0 THEN i END) OVER (PARTITION BY customer_id ORDER BY week
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS run
  FROM series
), flags AS (
  SELECT customer_id, week, i, lag(run) OVER (PARTITION BY customer_id ORDER BY week) AS prev_run, purchases
  FROM runs
), firsts AS (
  SELECT customer_id, arg_min(week, week) AS churn_week, arg_min(prev_run, week) AS run_weeks, arg_min(i, week) AS ci
  FROM flags WHERE purchases = 0 AND prev_run >= 2 GROUP BY 1
)
SELECT f.customer_id, f.churn_week, CAST(f.run_weeks AS BIGINT) AS run_weeks,
       CAST(sum(r.purchases) AS BIGINT) AS run_purchases, max(r.last_ts) AS last_purchase
FROM firsts f JOIN runs r ON r.customer_id = f.customer_id AND r.i < f.ci AND r.i >= f.ci - f.run_weeks
GROUP BY 1, 2, 3
"""

CUSTOMER_REACTIVATION = f"""
WITH weekly AS (
  SELECT customer_id, CAST(date_trunc('week', sale_date) AS DATE) AS week, min(sale_date) AS first_ts, max(sale_date) AS last_ts
  FROM ({_ACCEPTED}) GROUP BY 1, 2
), neighbours AS (
  SELECT *, lag(week) OVER w AS before, lead(week) OVER w AS after, lead(first_ts) OVER w AS reactivated_at
  FROM weekly WINDOW w AS (PARTITION BY customer_id ORDER BY week)
)
SELECT customer_id, CAST(week + 7 AS DATE) AS churn_week, last_ts AS last_purchase, reactivated_at,
       CAST((after - week) // 7 - 1 AS BIGINT) AS weeks_away
FROM neighbours WHERE before = week - 7 AND after > week + 7
"""


def _score(value: str) -> str:
    return f"CAST(1 + 5 * (rank() OVER (ORDER BY {value}) - 1) // count(*) OVER () AS INTEGER)"


CUSTOMER_RFM_SCORES = f"""
SELECT customer_id, last_purchase, sales_count, total_revenue, {_score("last_purchase")} AS recency_score,
       {_score("sales_count")} AS frequency_score, {_score("total_revenue")} AS monetary_score
FROM ({CUSTOMER_PURCHASE_SUMMARY})
"""


def _differences(dimension: str, source: str, published: str, key: str, fields: list[str]) -> str:
    changed = ", ".join(f"CASE WHEN s.{f} IS DISTINCT FROM p.{f} THEN '{f}' END" for f in sorted(fields))
    return f"""
SELECT '{dimension}' AS dimension, coalesce(s.{key}, p.{key}) AS key,
       CASE WHEN p.{key} IS NULL THEN 'missing' WHEN s.{key} IS NULL THEN 'gone' ELSE 'changed' END AS status,
       CASE WHEN p.{key} IS NULL OR s.{key} IS NULL THEN CAST([] AS VARCHAR[])
            ELSE list_filter([{changed}], lambda x: x IS NOT NULL) END AS changed_fields
FROM (SELECT * FROM ({source}) WHERE {key} IS NOT NULL) s
FULL JOIN (SELECT * FROM ({published}) WHERE {key} IS NOT NULL) p ON s.{key} = p.{key}
WHERE s.{key} IS NULL OR p.{key} IS NULL OR {" OR ".join(f"s.{f} IS DISTINCT FROM p.{f}" for f in fields)}
"""


_LAST_POLL = f"SELECT poll_id FROM ({SALESPERSON_POLL_OUTCOMES}) WHERE outcome = 'ok' ORDER BY polled_at DESC, poll_id DESC LIMIT 1"

STALE_DIMENSION_RECORDS = " UNION ALL ".join(
    f"SELECT * FROM ({part})"
    for part in [
        _differences(
            "product",
            "SELECT * FROM product_outbox WHERE processed",
            f"SELECT * FROM ({CURRENT_PRODUCTS}) WHERE product_id NOT IN (SELECT product_id FROM product_outbox WHERE NOT processed)",
            "product_id",
            ["name", "category", "price", "manufacturer"],
        ),
        _differences(
            "customer", CUSTOMER_DIMENSION_UPSERT, CURRENT_CUSTOMERS, "customer_id", ["name", "email", "segment", "region"]
        ),
        _differences(
            "salesperson",
            f"SELECT * FROM ({INGEST_SALESPERSON_POLLS}) WHERE poll_id IN ({_LAST_POLL}) "
            "QUALIFY row_number() OVER (PARTITION BY salesperson_id ORDER BY position DESC) = 1",
            f"SELECT * FROM ({CURRENT_SALESPEOPLE}) WHERE EXISTS ({_LAST_POLL})",
            "salesperson_id",
            ["name", "email", "city", "country"],
        ),
    ]
)

CUSTOMER_BUYING_SESSIONS = f"""
WITH gaps AS (
  SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS pause FROM ({_ACCEPTED})
), numbered AS (
  SELECT *, sum(CASE WHEN pause < INTERVAL 30 MINUTE THEN 0 ELSE 1 END) OVER (PARTITION BY customer_id ORDER BY sale_date) AS session FROM gaps
)
SELECT customer_id, min(sale_date) AS session_start, max(sale_date) AS session_end, count(*) AS sales_count,
       CAST(sum(total_amount) AS DECIMAL(29,4)) AS total_revenue, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT product_id) AS distinct_products
FROM numbered GROUP BY customer_id, session
"""

_ADDED_SALES = f"""
SELECT record_ts, total_amount, quantity, channel, customer_region, customer_segment, product_category
FROM ({_ACCEPTED}) WHERE clock_ts >= window_end
UNION ALL
SELECT e.record_ts, e.total_amount, e.quantity, e.channel, r.customer_region, r.customer_segment, r.product_category
FROM ({REPROCESS_DEAD_LETTERS}) r JOIN ({ENRICHED_FULL}) e USING ("partition", "offset")
"""

CORRECT_WINDOW_TOTALS = f"""
SELECT a.dimension, a.key, a.window_start, a.window_end,
       coalesce(s.total_sales, 0) AS streamed_sales, coalesce(s.total_sales, 0) + a.total_sales AS corrected_sales,
       coalesce(s.total_revenue, 0) AS streamed_revenue, coalesce(s.total_revenue, 0) + a.total_revenue AS corrected_revenue,
       coalesce(s.total_quantity, 0) AS streamed_quantity, coalesce(s.total_quantity, 0) + a.total_quantity AS corrected_quantity
FROM ({_dimension_totals(_ADDED_SALES, "record_ts", "5 MINUTE", _DIMS)}) a
LEFT JOIN ({WINDOW_SALES_BY_DIMENSION}) s USING (dimension, key, window_start)
"""

_LAST_ROSTER = f"""
SELECT * FROM ({INGEST_SALESPERSON_POLLS}) WHERE poll_id IN ({_LAST_POLL})
QUALIFY row_number() OVER (PARTITION BY salesperson_id ORDER BY position DESC) = 1
"""
_SOURCE_SALES = f"""
SELECT s.*, timezone('UTC', s.sale_date) AS sold_at, c.region, c.segment, p.category,
       CASE WHEN r.country IS NOT NULL THEN r.city END AS city, r.country
FROM sale_outbox s JOIN ({CUSTOMER_DIMENSION_UPSERT}) c USING (customer_id) JOIN product_outbox p USING (product_id)
LEFT JOIN ({_LAST_ROSTER}) r ON r.salesperson_id = s.salesperson_id
WHERE c.name IS NOT NULL AND p.name IS NOT NULL
"""
_SOURCE_KEYS = {"region": "region", "segment": "segment", "category": "category", "channel": "channel", "salesperson": "salesperson_id", "city": "city"}

SALES_TOTALS_FROM_SOURCES = f"""
WITH sold AS MATERIALIZED ({_SOURCE_SALES}), keyed AS ({" UNION ALL ".join(
    f"SELECT '{d}' AS dimension, {k} AS key, {'country' if d == 'city' else 'NULL::VARCHAR'} AS country, sold_at, total_amount, quantity FROM sold" for d, k in _SOURCE_KEYS.items())})
SELECT dimension, key, country, time_bucket(INTERVAL 5 MINUTE, sold_at) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, sold_at) + INTERVAL 5 MINUTE AS window_end, count(*) AS total_sales,
       CAST(sum(total_amount) AS DECIMAL(29,4)) AS total_revenue, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       {_aov("sum(total_amount)", "count(*)")} AS average_order_value
FROM keyed WHERE key IS NOT NULL GROUP BY ALL
"""

_SPELLINGS = " UNION ALL ".join(
    f"SELECT '{f}' AS field, {c} AS value, total_amount FROM sold"
    for f, c in {**_DIMS, "city": "salesperson_city", "country": "salesperson_country"}.items()
)

SPELLING_VARIANTS = f"""
WITH sold AS MATERIALIZED ({_ACCEPTED}), spelled AS (
  SELECT field, value, lower(trim(value, ' ')) AS name, count(*) AS sales_count, CAST(sum(total_amount) AS DECIMAL(29,4)) AS total_revenue
  FROM ({_SPELLINGS}) WHERE value IS NOT NULL GROUP BY field, value)
SELECT s.field, s.value, (SELECT p.value FROM spelled p WHERE p.field = s.field AND p.name = s.name ORDER BY p.sales_count DESC, p.value LIMIT 1) AS preferred,
       s.sales_count, s.total_revenue
FROM spelled s WHERE (SELECT count(*) FROM spelled o WHERE o.field = s.field AND o.name = s.name) > 1
"""

CUSTOMER_COHORT_RETENTION = f"""
WITH bought AS MATERIALIZED (
  SELECT customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, total_amount FROM ({_ACCEPTED})
  UNION ALL SELECT customer_id, CAST(date_trunc('month', timezone('UTC', sale_date)) AS DATE), total_amount FROM sale_archive
), newcomers AS (SELECT customer_id, min(month) AS cohort_month FROM bought GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM newcomers GROUP BY cohort_month),
months AS (SELECT CAST(unnest(generate_series((SELECT min(month) FROM bought), (SELECT max(month) FROM bought), INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT s.cohort_month, CAST(date_diff('month', s.cohort_month, m.month) AS INTEGER) AS months_since, s.cohort_customers,
       count(DISTINCT b.customer_id) AS active_customers, CAST(coalesce(sum(b.total_amount), 0) AS DECIMAL(29,4)) AS revenue
FROM sizes s JOIN months m ON m.month >= s.cohort_month
LEFT JOIN (SELECT * FROM bought JOIN newcomers USING (customer_id)) b ON b.cohort_month = s.cohort_month AND b.month = m.month
GROUP BY ALL
"""

# Rejected sales look at every moment within a day at which their customer or product changes.
ENRICH_WAITING_SALES = f"""
WITH c AS MATERIALIZED ({CUSTOMER_VERSIONS}), p AS MATERIALIZED ({PRODUCT_VERSIONS}), sp AS MATERIALIZED ({SALESPERSON_VERSIONS}),
sales AS MATERIALIZED ({ENRICHED_SALES}),
moments AS (
  SELECT "partition", "offset", customer_id, product_id, record_ts AS t FROM sales
  UNION SELECT s."partition", s."offset", s.customer_id, s.product_id, v.record_ts FROM sales s
  JOIN (SELECT 'c' AS kind, key, record_ts FROM c UNION ALL SELECT 'p', key, record_ts FROM p) v
    ON v.key = CASE v.kind WHEN 'c' THEN s.customer_id ELSE s.product_id END
   AND v.record_ts > s.record_ts AND v.record_ts <= s.record_ts + INTERVAL 24 HOUR
  WHERE NOT s.accepted
), known AS (
  SELECT m."partition", m."offset", min(m.t) AS resolved_at FROM moments m
  JOIN c ON c.key = m.customer_id AND c.name IS NOT NULL AND NOT c.is_deleted AND c.valid_from <= m.t AND (c.valid_to IS NULL OR m.t < c.valid_to)
  JOIN p ON p.key = m.product_id AND p.name IS NOT NULL AND NOT p.is_deleted AND p.valid_from <= m.t AND (p.valid_to IS NULL OR m.t < p.valid_to)
  GROUP BY 1, 2
), shown AS (
  SELECT s.*, k.resolved_at, coalesce(k.resolved_at, s.record_ts + INTERVAL 24 HOUR) AS t FROM sales s LEFT JOIN known k USING ("partition", "offset")
)
SELECT s."partition", s."offset", s.record_ts, s.sale_id, s.resolved_at IS NOT NULL AS accepted, s.resolved_at,
       c.name AS customer_name, c.segment AS customer_segment, c.region AS customer_region, p.name AS product_name, p.category AS product_category,
       sp.name AS salesperson_name, sp.city AS salesperson_city, sp.country AS salesperson_country
FROM shown s
LEFT JOIN c ON NOT c.is_deleted AND c.key = s.customer_id AND c.valid_from <= s.t AND (c.valid_to IS NULL OR s.t < c.valid_to)
LEFT JOIN p ON NOT p.is_deleted AND p.key = s.product_id AND p.valid_from <= s.t AND (p.valid_to IS NULL OR s.t < p.valid_to)
LEFT JOIN sp ON NOT sp.is_deleted AND sp.key = s.salesperson_id AND sp.valid_from <= s.t AND (sp.valid_to IS NULL OR s.t < sp.valid_to)
"""

_POLL_HISTORY = INGEST_SALESPERSON_POLLS.replace("salesperson_polls", "salesperson_poll_history")

SALESPERSON_ASSIGNMENTS = f"""
WITH listed AS MATERIALIZED ({_POLL_HISTORY}),
polls AS (SELECT poll_id, polled_at, row_number() OVER (ORDER BY polled_at, poll_id) AS n FROM (SELECT DISTINCT poll_id, polled_at FROM listed)),
places AS (
  SELECT l.salesperson_id, l.city, l.country, p.* FROM listed l JOIN polls p USING (poll_id) WHERE salesperson_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY poll_id, salesperson_id ORDER BY position DESC) = 1
), steps AS (
  SELECT *, lag(n) OVER w AS before, lead(n) OVER w AS after,
         coalesce(lag(n) OVER w = n - 1 AND lag(city) OVER w IS NOT DISTINCT FROM city AND lag(country) OVER w IS NOT DISTINCT FROM country, FALSE) AS goes_on
  FROM places WINDOW w AS (PARTITION BY salesperson_id ORDER BY n)
), runs AS (SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY salesperson_id ORDER BY n) AS run FROM steps)
SELECT salesperson_id, arg_min(poll_id, n) AS first_poll_id, any_value(city) AS city, any_value(country) AS country,
       arg_min(polled_at, n) AS first_seen, arg_max(polled_at, n) AS last_seen, count(*) AS polls,
       CASE WHEN min(n) = 1 THEN 'initial' WHEN min(before) IS NULL OR run = 1 THEN 'hired'
            WHEN min(before) = min(n) - 1 THEN 'moved' ELSE 'returned' END AS began,
       CASE WHEN max(n) = (SELECT max(n) FROM polls) THEN 'open' WHEN arg_max(coalesce(after, 0), n) = max(n) + 1 THEN 'moved' ELSE 'left' END AS ended
FROM runs GROUP BY salesperson_id, run
"""

SALES_RATE_ALERTS = f"""
WITH sold AS MATERIALIZED (
  SELECT lower(trim(customer_region, ' ')) AS region, date_trunc('hour', record_ts) AS hour FROM ({_ACCEPTED}) WHERE customer_region IS NOT NULL
), hours AS (SELECT unnest(generate_series((SELECT min(hour) FROM sold), (SELECT max(hour) FROM sold), INTERVAL 1 HOUR)) AS hour),
counted AS (
  SELECT r.region, h.hour, count(s.region) AS n FROM (SELECT DISTINCT region FROM sold) r CROSS JOIN hours h
  LEFT JOIN sold s ON s.region = r.region AND s.hour = h.hour GROUP BY 1, 2
), judged AS (
  SELECT c.region, c.hour, c.n, count(*) AS seen, CAST(sum(b.n) AS HUGEINT) AS s, CAST(sum(b.n * b.n) AS HUGEINT) AS ss
  FROM counted c JOIN counted b ON b.region = c.region AND b.hour < c.hour AND b.hour >= c.hour - INTERVAL 168 HOUR GROUP BY 1, 2, 3
)
SELECT region, hour, n AS sales_count, s / 168.0 AS expected_sales, sqrt(168 * ss - s * s) / 168.0 AS deviation,
       CASE WHEN 168 * n > s THEN 'high' ELSE 'low' END AS kind
FROM judged WHERE seen = 168 AND (168 * n - s) * (168 * n - s) > 9 * (168 * ss - s * s)
"""

RETIRE_WINDOW_TOTALS = f"""
WITH windows AS MATERIALIZED (
  SELECT dimension, window_start, window_end, total_sales, total_revenue, total_quantity FROM ({WINDOW_SALES_BY_DIMENSION})
  UNION ALL SELECT 'city', window_start, window_end, sales_count, total_revenue, total_quantity FROM ({WINDOW_SALES_BY_CITY})
  UNION ALL SELECT 'salesperson', window_start, window_end, sales_count, total_revenue, total_quantity FROM ({WINDOW_SALES_BY_SALESPERSON})
)
SELECT dimension, CAST(window_start AS DATE) AS day, window_end <= (SELECT max(window_end) FROM windows) - INTERVAL 24 HOUR AS archived,
       count(*) AS windows, CAST(sum(total_sales) AS BIGINT) AS total_sales, CAST(sum(total_revenue) AS DECIMAL(29,4)) AS total_revenue,
       CAST(sum(total_quantity) AS BIGINT) AS total_quantity
FROM windows GROUP BY ALL
"""

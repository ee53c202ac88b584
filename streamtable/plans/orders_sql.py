"""DuckDB statements that state what the order jobs return."""

_OBJ = "txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'"


def _kind(path: str, types: str) -> str:
    return f"coalesce(json_type(txt, '$.{path}') IN ({types}, 'NULL'), true)"


_INT, _NUM, _STR = "'BIGINT', 'UBIGINT'", "'BIGINT', 'UBIGINT', 'DOUBLE'", "'VARCHAR'"

#: New orders that fit ``{order_id integer, total_amount number, customer_name string}``.
ORDERS = f"""
o AS (
  SELECT "partition", "offset", "timestamp",
         TRY_CAST(json_extract_string(txt, '$.order_id') AS BIGINT) AS order_id,
         TRY_CAST(json_extract_string(txt, '$.total_amount') AS DOUBLE) AS total_amount,
         json_extract_string(txt, '$.customer_name') AS customer_name
  FROM (SELECT DISTINCT "partition", "offset", "timestamp", decode(value) AS txt FROM new_orders)
  WHERE {_OBJ} AND {_kind('order_id', _INT)} AND {_kind('total_amount', _NUM)}
    AND {_kind('customer_name', _STR)})
"""

#: Shipments that fit ``{order_id integer, shipment_id integer, warehouse string}``.
SHIPMENTS = f"""
s AS (
  SELECT "partition", "offset", "timestamp",
         TRY_CAST(json_extract_string(txt, '$.order_id') AS BIGINT) AS order_id,
         TRY_CAST(json_extract_string(txt, '$.shipment_id') AS BIGINT) AS shipment_id,
         json_extract_string(txt, '$.warehouse') AS warehouse
  FROM (SELECT DISTINCT "partition", "offset", "timestamp", decode(value) AS txt FROM shipments)
  WHERE {_OBJ} AND {_kind('order_id', _INT)} AND {_kind('shipment_id', _INT)}
    AND {_kind('warehouse', _STR)})
"""

DECODED_ORDERS_SQL = ("WITH " + ORDERS +
                      'SELECT "partition", "offset", order_id, total_amount, customer_name FROM o')

ORDER_SHIPMENT_PAIRS_SQL = "WITH " + ORDERS + "," + SHIPMENTS + """
SELECT o."partition" AS order_partition, o."offset" AS order_offset,
       s."partition" AS shipment_partition, s."offset" AS shipment_offset,
       o.order_id, o.total_amount, o.customer_name, s.shipment_id, s.warehouse
FROM o JOIN s ON o.order_id = s.order_id
 AND s."timestamp" BETWEEN o."timestamp" - INTERVAL 1 HOUR AND o."timestamp" + INTERVAL 1 HOUR"""

ORDERS_FROM_OFFSET_10_SQL = """
SELECT DISTINCT "partition", "offset", "timestamp", decode(key) AS key, decode(value) AS value
FROM new_orders WHERE "offset" >= 10"""

MERGED_ORDER_FEEDS_SQL = """
SELECT DISTINCT CASE topic WHEN 'orders_local' THEN 'LOCAL' WHEN 'orders_3rdparty' THEN '3RD PARTY' END AS src,
       "partition", "offset", ordertime, orderid, itemid, orderunits, address
FROM channel_orders"""

ORDER_FEEDS_SQL = "SELECT * FROM channel_orders"

CHANNEL_UNITS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, "timestamp" AT TIME ZONE 'UTC') AS window_start,
       time_bucket(INTERVAL 1 HOUR, "timestamp" AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS window_end,
       CASE topic WHEN 'orders_local' THEN 'LOCAL' WHEN 'orders_3rdparty' THEN '3RD PARTY' END AS src,
       itemid, sum(orderunits) AS units
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM channel_orders)
GROUP BY ALL"""

ORDER_FULFILMENT_SQL = "WITH " + ORDERS + "," + SHIPMENTS + """,
f AS (SELECT * FROM o WHERE order_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY "timestamp", "partition", "offset") = 1)
SELECT f.order_id, f."timestamp" AS ordered_at, f.total_amount, f.customer_name, count(s."offset") AS shipments,
       min(s."timestamp") AS first_shipped_at,
       coalesce(bool_or(s."timestamp" BETWEEN f."timestamp" - INTERVAL 1 HOUR AND f."timestamp" + INTERVAL 1 HOUR), false) AS in_time
FROM f LEFT JOIN s ON f.order_id = s.order_id GROUP BY ALL"""

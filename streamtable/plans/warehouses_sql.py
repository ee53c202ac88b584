"""DuckDB statement that states what the warehouse join returns."""

_VERSIONS = """
{name} AS (
  SELECT TRY_CAST(trim(decode(key)) AS INT) AS warehouse_id, "offset", txt IS NULL AS deleted, {cols}
  FROM (SELECT DISTINCT key, "partition", "offset", decode(value) AS txt FROM {table})
  WHERE regexp_full_match(trim(decode(key)), '[+-]?[0-9]+') AND TRY_CAST(trim(decode(key)) AS INT) IS NOT NULL
    AND (txt IS NULL OR (json_valid(txt) AND json_type(txt) = 'OBJECT'
      AND coalesce(json_type(txt, '$.warehouse_id') IN ('BIGINT', 'UBIGINT', 'NULL')
                   AND coalesce(abs(TRY_CAST(json_extract_string(txt, '$.warehouse_id') AS HUGEINT)) <= 2147483647, true), true)
      AND {checks}))),
{name}_now AS (
  SELECT * FROM {name}
  QUALIFY row_number() OVER (PARTITION BY warehouse_id ORDER BY "offset" DESC) = 1)
"""

LOCATIONS = _VERSIONS.format(
    name="loc", table="warehouse_locations",
    cols="json_extract_string(txt, '$.city') AS city, json_extract_string(txt, '$.country') AS country",
    checks="coalesce(json_type(txt, '$.city') IN ('VARCHAR', 'NULL'), true) "
           "AND coalesce(json_type(txt, '$.country') IN ('VARCHAR', 'NULL'), true)")
SIZES = _VERSIONS.format(
    name="size", table="warehouse_sizes",
    cols="TRY_CAST(json_extract_string(txt, '$.square_footage') AS DOUBLE) AS square_footage",
    checks="coalesce(json_type(txt, '$.square_footage') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)")

CURRENT_WAREHOUSES_SQL = "WITH " + LOCATIONS + "," + SIZES + """
SELECT l.warehouse_id, l.city, l.country, s.square_footage
FROM loc_now l JOIN size_now s ON l.warehouse_id = s.warehouse_id
WHERE NOT l.deleted AND NOT s.deleted"""

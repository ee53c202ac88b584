"""DuckDB statements that state what the keyed-line jobs return."""

_SPLIT = """
k AS (
  SELECT topic, "partition", "offset", "timestamp", trim(split_part(txt, ':', 1)) AS key,
         substr(txt, position(':' IN txt) + 1) AS value
  FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(value) AS txt FROM keyed_lines)
  WHERE position(':' IN txt) > 0 AND trim(split_part(txt, ':', 1)) <> '')
"""

KEYED_LINES_SQL = "WITH " + _SPLIT + 'SELECT topic, "partition", "offset", key, value FROM k'

LATEST_PAIRS_SQL = "WITH " + _SPLIT + """,
p AS (SELECT *, string_split(value, ',') AS parts FROM k),
ok AS (
  SELECT topic, key, "timestamp", "partition", "offset",
         TRY_CAST(trim(parts[1]) AS INT) AS a, TRY_CAST(trim(parts[2]) AS INT) AS b
  FROM p WHERE len(parts) = 2
    AND regexp_full_match(trim(parts[1]), '[+-]?[0-9]+') AND regexp_full_match(trim(parts[2]), '[+-]?[0-9]+')
    AND TRY_CAST(trim(parts[1]) AS INT) IS NOT NULL AND TRY_CAST(trim(parts[2]) AS INT) IS NOT NULL)
SELECT topic, key, a, b FROM ok
QUALIFY row_number() OVER (PARTITION BY topic, key ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1"""

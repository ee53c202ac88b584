"""DuckDB statements that state what the text jobs return."""

_LINES = """(SELECT DISTINCT topic, "partition", "offset", value, decode(value) AS txt FROM text_lines)"""
_COLLAPSED = "regexp_replace(txt, '[ ,.\n\t]+', ' ', 'g')"
_TRIMMED = f"len(string_split(regexp_replace({_COLLAPSED}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), ' '))"
_UNTRIMMED = f"len(string_split({_COLLAPSED}, ' '))"
_DIGITS = ("CASE WHEN regexp_replace(txt, '[^0-9]', '', 'g') = '' THEN 0.0 "
           "ELSE CAST(regexp_replace(txt, '[^0-9]', '', 'g') AS DOUBLE) END")
_VOWELS = "len(list_distinct(regexp_extract_all(txt, '[aeiou]')))"

UTF8_ROUND_TRIP_SQL = f'SELECT topic, "partition", "offset", txt AS text, value AS bytes FROM {_LINES}'

LINES_SQL = f'SELECT topic, "partition", "offset", txt AS value FROM {_LINES}'

SPACE_PIECES_SQL = f"""
SELECT topic, "partition", "offset", CAST(generate_subscripts(parts, 1) - 1 AS INT) AS pos,
       unnest(parts) AS word
FROM (SELECT *, string_split(txt, ' ') AS parts FROM {_LINES} WHERE txt IS NOT NULL)"""

LINE_STATISTICS_SQL = f"""
SELECT topic, "partition", "offset",
  CAST(CASE WHEN txt IS NOT NULL THEN {_TRIMMED} END AS INT) AS words_trimmed,
  CAST(CASE WHEN txt IS NOT NULL THEN {_UNTRIMMED} END AS INT) AS words_untrimmed,
  CASE WHEN txt IS NOT NULL THEN {_DIGITS} END AS digits,
  CAST(CASE WHEN txt IS NOT NULL THEN {_VOWELS} END AS INT) AS vowels
FROM {_LINES}"""

ANNOTATED_COUNTS_SQL = f"""
SELECT topic, "partition", "offset", CAST({_TRIMMED} AS VARCHAR) AS key,
       CAST({_TRIMMED} AS VARCHAR) || ' -> ' || txt AS value FROM {_LINES}"""

RELAYED_COUNTS_SQL = f"""
SELECT topic, "partition", "offset", CAST({_UNTRIMMED} AS VARCHAR) AS value FROM {_LINES}"""

WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS count FROM (
  SELECT unnest(string_split(txt, ' ')) AS word FROM {_LINES} WHERE txt IS NOT NULL) GROUP BY word"""

DIGIT_SUM_SQL = f"SELECT sum({_DIGITS}) AS value FROM {_LINES}"

LINE_VOWELS_SQL = f"""
SELECT topic, "partition", "offset", txt AS value,
       CAST(CASE WHEN txt IS NOT NULL THEN {_VOWELS} END AS INT) AS letters_count FROM {_LINES}"""

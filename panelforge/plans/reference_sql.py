"""Shared pieces of the reference SQL that the tests run on DuckDB.

Each query module states, beside its query, a SQL text that computes the same
result directly over the panel tables (registered as views under their table
names).  The tests compare the Spark result with it.  These fragments spell
out the cleaning rules once, in DuckDB's dialect.
"""

from __future__ import annotations


def year_sql(col: str) -> str:
    """The year rule: text before the first '-', trimmed, digits with optional
    leading '+' and optional '.digits', at most 2147483647."""
    p = f"trim(split_part({col}, '-', 1))"
    digits = f"TRY_CAST(regexp_extract({p}, '^\\+?([0-9]+)', 1) AS BIGINT)"
    return (
        f"(CASE WHEN regexp_full_match({p}, '\\+?[0-9]+(\\.[0-9]+)?') "
        f"AND {digits} <= 2147483647 THEN CAST({digits} AS INTEGER) END)"
    )


def value_sql(col: str) -> str:
    """The value rule: commas removed, then a decimal number, Infinity or NaN."""
    s = f"replace({col}, ',', '')"
    return (
        f"(CASE WHEN regexp_full_match({s}, "
        f"'\\s*[+-]?(([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity|NaN)\\s*') "
        f"THEN TRY_CAST(regexp_replace({s}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END)"
    )


def missing_sql(v: str) -> str:
    return f"({v} IS NULL OR isnan({v}))"


# Current landing of each raw file, labelled by catalogue.
CURRENT_RAW_CTE = """
latest AS (
  SELECT source_file, max(landed_at) AS landed_at FROM raw_observations GROUP BY source_file
),
current_raw AS (
  SELECT r.* FROM raw_observations r JOIN latest l USING (source_file, landed_at)
)"""

TRUSTED_CTE = (
    CURRENT_RAW_CTE
    + f""",
typed AS (
  SELECT c.label AS indicator, nullif(r.country, '') AS country,
         {year_sql('r.date')} AS date, {value_sql('r.value')} AS value
  FROM current_raw r LEFT JOIN indicator_catalog c ON c.file_name = r.source_file
),
trusted AS (
  SELECT * FROM typed WHERE NOT {missing_sql('value')} AND date >= 2000
)"""
)

ANNUAL_CTE = (
    TRUSTED_CTE
    + """,
annual AS (
  SELECT indicator, country, date AS year, avg(value) AS annual_mean, count(*) AS rows
  FROM trusted GROUP BY indicator, country, date
)"""
)

# Accepted responses and their observations.
RESPONSES_CTE = """
parsed AS (
  SELECT r.*, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j
  FROM api_responses r
),
classified AS (
  SELECT *,
    CASE
      WHEN status <> 200 THEN 'status'
      WHEN j IS NULL OR json_type(j) <> 'ARRAY' OR coalesce(json_type(j, '$[1]'), 'NULL') <> 'ARRAY'
        THEN 'envelope'
      WHEN TRY_CAST(json_extract(j, '$[0].pages') AS DOUBLE) > 1 THEN 'truncated'
      ELSE 'ok'
    END AS outcome
  FROM parsed
),
elements AS (
  SELECT c.response_id, c.batch_id, c.indicator_code, c.outcome, c.fetched_at,
         e.key AS pos, e.value AS el
  FROM classified c, json_each(c.j, '$[1]') e
  WHERE c.j IS NOT NULL AND json_type(c.j) = 'ARRAY' AND json_type(c.j, '$[1]') = 'ARRAY'
),
observations AS (
  SELECT response_id, batch_id, indicator_code, outcome, fetched_at,
         CAST(pos AS INTEGER) AS position,
         json_extract_string(el, '$.country.id') AS country_id,
         json_extract_string(el, '$.country.value') AS country,
         json_extract_string(el, '$.date') AS date,
         TRY_CAST(json_extract(el, '$.value') AS DOUBLE) AS value
  FROM elements
)"""

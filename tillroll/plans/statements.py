"""Shared SQL fragments (DuckDB dialect) for the statements that state what the jobs return.

Each job module keeps its own ``*_SQL`` statements beside the job; they run over the source
tables registered as views under their own names and are used to check the jobs. The fragments
here (day-first and ISO time parsing, the resolved daily rate, the repaired sales view) are
shared by several of them.
"""

from __future__ import annotations

DAY_FIRST_RE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?$"
ISO_RE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?: ([0-9]{2}):([0-9]{2}):([0-9]{2})|T([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)$"


def _trim(expr: str) -> str:
    return rf"regexp_replace({expr}, '^\s+|\s+$', '', 'g')"


def _stamp(y: str, mo: str, d: str, h: str, mi: str, s: str) -> str:
    return (f"try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', {y}, {mo}, {d}, {h}, {mi}, {s}), "
            f"'%Y-%m-%d %H:%M:%S')")


def day_first_sql(expr: str) -> str:
    """Day-first parse of ``expr`` as a DuckDB expression (null when not a valid time)."""
    t = _trim(expr)

    def g(i: int) -> str:
        return f"TRY_CAST(NULLIF(regexp_extract({t}, '{DAY_FIRST_RE}', {i}), '') AS BIGINT)"

    return (f"(CASE WHEN regexp_matches({t}, '{DAY_FIRST_RE}') THEN "
            f"{_stamp(g(3), g(2), g(1), g(4), g(5), f'coalesce({g(6)}, 0)')} END)")


def iso_sql(expr: str) -> str:
    t = _trim(expr)

    def g(i: int) -> str:
        return f"TRY_CAST(NULLIF(regexp_extract({t}, '{ISO_RE}', {i}), '') AS BIGINT)"

    return (f"(CASE WHEN regexp_matches({t}, '{ISO_RE}') THEN "
            f"{_stamp(g(1), g(2), g(3), f'coalesce({g(4)}, {g(7)})', f'coalesce({g(5)}, {g(8)})', f'coalesce({g(6)}, {g(9)}, 0)')} END)")


def any_time_sql(expr: str) -> str:
    return f"coalesce({iso_sql(expr)}, {day_first_sql(expr)})"


#: Resolved daily rates: status 200, a JSON object body, numeric members of "Rate", latest fetch wins.
DAILY_RATES_CTE = r"""
usable AS (
  SELECT fetch_id, fetched_at, body FROM rate_payloads
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
) , members AS (
  SELECT fetch_id, fetched_at,
         unnest(map_entries(CAST(json_extract(body, '$.Rate') AS MAP(VARCHAR, JSON)))) AS e
  FROM usable WHERE json_type(body, '$.Rate') = 'OBJECT'
), obs AS (
  SELECT fetch_id, fetched_at,
         CASE WHEN regexp_matches(substr(e.key, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN TRY_CAST(try_strptime(substr(e.key, 1, 10), '%Y-%m-%d') AS DATE) END AS date,
         CASE WHEN json_type(e.value) IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(e.value AS DOUBLE) END AS Rate
  FROM members
), daily AS (
  SELECT date, arg_max(Rate, (fetched_at, fetch_id)) AS Rate FROM obs
  WHERE date IS NOT NULL AND Rate IS NOT NULL GROUP BY date
)
"""


SALES_VIEW_SQL = f"""
SELECT InvoiceNo, Description, Quantity, UnitPrice, CustomerID, {day_first_sql('InvoiceDate')} AS InvoiceDateTime,
       CASE WHEN Country = 'EIREs' THEN 'EIRE' ELSE Country END AS Country,
       regexp_replace(StockCode, '[A-Z]', '', 'g') AS StockCode
FROM retail_lines
"""

"""SQL fragments for stating query results in plain SQL (DuckDB dialect).

The query modules use these to write their reference SQL: the same result,
stated independently of the Spark plan, over views named like the tables.
"""

from __future__ import annotations

from embertide.schemas import CALL_LOG_COLUMNS, TIME_COLUMNS


def time_sql(c: str) -> str:
    """SQL for a strict ``MM/dd/yyyy hh:mm:ss a`` parse; null when invalid."""
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} "
        f"(0[1-9]|1[0-2]):[0-9]{{2}}:[0-9]{{2}} (AM|PM)') "
        f"THEN try_strptime({c}, '%m/%d/%Y %I:%M:%S %p') END)"
    )


def date_sql(c: str) -> str:
    """SQL for a strict ``MM/dd/yyyy`` parse; null when invalid."""
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"THEN try_strptime({c}, '%m/%d/%Y') END)"
    )


def secs_sql(later: str, earlier: str) -> str:
    return f"CAST(epoch({later}) - epoch({earlier}) AS BIGINT)"


_PARSED = ",\n    ".join(f"{time_sql(c)} AS t_{c}" for c in TIME_COLUMNS)

# Every call-log column, plus each time column parsed (t_<name>), the response
# delay and the two parsed dates.
CALLS_PARSED_CTE = f"""calls AS (
  SELECT *,
    {_PARSED},
    {secs_sql(time_sql('OnSceneDtTm'), time_sql('ReceivedDtTm'))} AS ResponseDelayedinSecs,
    {date_sql('CallDate')} AS IncidentDate,
    {date_sql('WatchDate')} AS OnWatchDate
  FROM fire_calls
)"""

_TIE = ", ".join(f"{c} ASC NULLS LAST" for c in CALL_LOG_COLUMNS)
_COLS = ", ".join(CALL_LOG_COLUMNS)

# One row per RowID: latest parsed AvailableDtTm, then smallest disposition,
# then smallest row column by column.
DEDUPED_CTE = f"""deduped AS (
  SELECT {_COLS} FROM (
    SELECT *, row_number() OVER (
      PARTITION BY RowID
      ORDER BY {time_sql('AvailableDtTm')} DESC NULLS LAST,
               CallFinalDisposition ASC NULLS LAST, {_TIE}) AS rn
    FROM fire_calls)
  WHERE rn = 1
)"""

DEDUPED_PARSED_CTE = f"""{DEDUPED_CTE},
dcalls AS (
  SELECT *,
    {_PARSED},
    {secs_sql(time_sql('OnSceneDtTm'), time_sql('ReceivedDtTm'))} AS ResponseDelayedinSecs,
    {date_sql('CallDate')} AS IncidentDate
  FROM deduped
)"""


def normalized_sql(c: str, case: str = "upper") -> str:
    squeezed = f"trim(regexp_replace({c}, '\\s+', ' ', 'g'))"
    return f"{case}({squeezed})"

"""SQL fragments shared by the DuckDB statements of the jobs."""

# Leading or trailing Unicode white space, as in the Spark cleaning helpers.
_WS = r"[\s\x0B\x{85}\p{Z}]"


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def cell_sql(expr: str) -> str:
    """Trimmed text with empty as NULL."""
    return f"nullif({trim_sql(expr)}, '')"


def decimal_sql(expr: str) -> str:
    t = trim_sql(expr)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({t} AS DOUBLE) END)"


def date_sql(expr: str) -> str:
    t = trim_sql(expr)
    return (
        "(CASE "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN CAST(try_strptime({t}, '%Y-%m-%d %H:%M:%S') AS DATE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') THEN CAST(try_strptime({t}, '%Y/%m/%d') AS DATE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{8}}') THEN CAST(try_strptime({t}, '%Y%m%d') AS DATE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{1,7}}') THEN CAST(DATE '1970-01-01' + TO_DAYS(CAST({t} AS INTEGER) - 25569) AS DATE) "
        "END)"
    )


def cents_sql(expr: str) -> str:
    return f"(floor(({expr}) * 100 + 0.5) / 100.0)"


def name_or_sql(name: str, fallback: str) -> str:
    return f"(CASE WHEN {name} IS NULL OR {name} = '' THEN {fallback} ELSE {name} END)"


# Latest cost record per product: latest calculation_date, then larger id.
LATEST_COST_CTE = """latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_code
      ORDER BY calculation_date DESC NULLS LAST, id DESC) AS rn
    FROM production_costs) WHERE rn = 1)"""

"""SQL text shared by the plain-SQL restatements of each report in plain SQL.

The restatements run in DuckDB over the raw tables registered as views
under their own names. Percentages there are rounded with integer arithmetic
on cents, so that half-way cases round away from zero exactly as the
decimal arithmetic of the Spark jobs does.
"""

from __future__ import annotations

CAL_START = "DATE '2024-01-01'"
CAL_END = "DATE '2025-12-31'"

STAGED_ORDERS = """staged AS (
    SELECT DISTINCT order_id, customer_id, product_id, order_date, geo_id, channel_id,
           quantity, unit_price, unit_cost, discount_amount
    FROM order_lines
)"""

LINES = f"""lines AS (
    SELECT *,
           CAST(date_trunc('month', order_date) AS DATE) AS month_start,
           CAST(round(quantity * unit_price, 2) AS DECIMAL(18,2)) AS revenue,
           CAST(round(quantity * unit_cost, 2) AS DECIMAL(18,2)) AS cogs
    FROM staged
    WHERE order_date BETWEEN {CAL_START} AND {CAL_END}
)"""

STAGED_EVENTS = """events AS (
    SELECT DISTINCT event_id, customer_id, event_date, event_type, plan_price, mrr_delta
    FROM subscription_events
)"""

# Type-2 history rebuilt from extract rows: a row opens a version when it is the
# customer's first or differs (null-safely) from the customer's previous row.
HISTORY = """ext AS (
    SELECT DISTINCT customer_id, geo_id, acquisition_channel_id, extracted_at FROM customer_extracts
),
flagged AS (
    SELECT *,
           lag(geo_id) OVER w AS prev_geo,
           lag(acquisition_channel_id) OVER w AS prev_chan,
           row_number() OVER w AS rn
    FROM ext
    WINDOW w AS (PARTITION BY customer_id ORDER BY extracted_at)
),
opened AS (
    SELECT customer_id, geo_id, acquisition_channel_id, extracted_at AS valid_from
    FROM flagged
    WHERE rn = 1 OR geo_id IS DISTINCT FROM prev_geo OR acquisition_channel_id IS DISTINCT FROM prev_chan
),
history AS (
    SELECT md5(CAST(customer_id AS VARCHAR) || '|' || strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f')) AS customer_sk,
           customer_id, geo_id, acquisition_channel_id, valid_from,
           lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to
    FROM opened
)"""


def cents(expr: str) -> str:
    """A money expression as an exact integer number of cents."""
    return f"CAST(({expr}) * 100 AS HUGEINT)"


def pct(n: str, d: str, places: int) -> str:
    """``round(100 * n / d, places)`` half away from zero, as a double; NULL when ``d`` is 0.

    ``n`` and ``d`` must be integer expressions (counts or cents).
    """
    scale = 10 ** (places + 2)
    unit = 10**places
    nn, dd = f"CAST(({n}) AS HUGEINT)", f"CAST(({d}) AS HUGEINT)"
    return (
        f"CAST(sign({nn}) * sign({dd}) * ((2 * abs({nn}) * {scale} + abs({dd})) // nullif(2 * abs({dd}), 0))"
        f" AS DOUBLE) / {unit}"
    )


def money_pct(n: str, d: str, places: int) -> str:
    """:func:`pct` of two money expressions."""
    return pct(cents(n), cents(d), places)


def months_between(first: str, last: str) -> str:
    """A ``months`` CTE with one ``month_start`` per month from ``first`` to ``last`` (ISO days)."""
    return (
        "months AS (SELECT CAST(unnest(generate_series("
        f"TIMESTAMP '{first}', TIMESTAMP '{last}', INTERVAL 1 MONTH)) AS DATE) AS month_start)"
    )


CAL_MONTHS = months_between("2024-01-01", "2025-12-01")


def ratio(n: str, d: str, places: int) -> str:
    """``round(n / d, places)`` half away from zero for non-negative integers, as a double."""
    unit = 10**places
    nn, dd = f"CAST(({n}) AS HUGEINT)", f"CAST(({d}) AS HUGEINT)"
    return f"CAST((2 * {nn} * {unit} + {dd}) // nullif(2 * {dd}, 0) AS DOUBLE) / {unit}"


# Each member's first exact signup and first exact cancel on or after it.
SPANS = """starts AS (
    SELECT customer_id, min(event_date) FILTER (WHERE event_type = 'signup') AS start
    FROM events GROUP BY customer_id
),
spans AS (
    SELECT s.customer_id, s.start,
           min(e.event_date) FILTER (WHERE e.event_type = 'cancel' AND e.event_date >= s.start) AS stop
    FROM starts s JOIN events e ON e.customer_id = s.customer_id
    WHERE s.start IS NOT NULL
    GROUP BY s.customer_id, s.start
)"""

# Staged order lines with the earliest landing stamp of their copies.
LANDED = """landed AS (
    SELECT order_id, customer_id, product_id, order_date, geo_id, channel_id, quantity, unit_price,
           unit_cost, discount_amount, min(ingested_at) AS first_ingested_at
    FROM order_lines
    GROUP BY order_id, customer_id, product_id, order_date, geo_id, channel_id, quantity, unit_price,
             unit_cost, discount_amount
)"""

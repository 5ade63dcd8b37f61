"""Reference SQL (DuckDB dialect) stating what each job returns, over views named like the tables.

These queries are a second, independent statement of each job's result: the test suite runs them
in DuckDB on small inputs and compares their rows with the Spark jobs. They favour clarity over
speed. Scores and grades start from the stored KRI table, as view ``kri_monthly``. The reporting cut-off is the
default 2025-12-31 throughout.
"""

from __future__ import annotations


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


# --- shared building blocks ------------------------------------------------------------------------

CURRENT_EVENTS_CTE = """current_events AS (
  SELECT * FROM risk_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC) = 1
)"""

CLEAN_EVENTS_CTE = """clean_events AS (
  SELECT * FROM current_events
  WHERE booking_location IS NOT NULL AND product IS NOT NULL
    AND event_date IS NOT NULL AND event_date <= DATE '2025-12-31'
)"""

MONTHLY_VOLUME_CTE = """monthly_volume AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS year_month, region, booking_location, team, product,
         CAST(SUM(transactions_count) AS BIGINT) AS transactions_count,
         CAST(SUM(clients_count) AS BIGINT) AS clients_count
  FROM volume_daily
  GROUP BY ALL
)"""

GRAIN_COLS = "year_month, region, booking_location, team, product"

# --- the clean event set and its monthly building blocks -------------------------------------------

EVENTS_CLEAN = _with(CURRENT_EVENTS_CTE, CLEAN_EVENTS_CTE) + "SELECT * FROM clean_events"
MONTHLY_VOLUME = _with(MONTHLY_VOLUME_CTE) + "SELECT * FROM monthly_volume"
# --- grading and scores, over the stored monthly KRI table as view kri_monthly ----------------------

KRI_ID_COLUMNS = [
    ("KRI_01", "kri_01_incident_rate_per_1k_txn"),
    ("KRI_02", "kri_02_aged_open_inc_over30_per_10k_clients"),
    ("KRI_03", "kri_03_complaint_rate_per_10k_clients"),
    ("KRI_04", "kri_04_substantiated_complaints_per_10k_clients"),
    ("KRI_05", "kri_05_processing_error_rate_per_1k_txn"),
    ("KRI_06", "kri_06_open_items_over_sla_per_10k_clients"),
    ("KRI_07", "kri_07_overdue_tasks_per_10k_clients"),
    ("KRI_08", "kri_08_kyc_overdue_per_10k_clients"),
    ("KRI_09", "kri_09_high_risk_txn_per_1k_txn"),
    ("KRI_10", "kri_10_recon_breaks_per_1k_txn"),
    ("KRI_11", "kri_11_limit_breaches_per_1k_txn"),
    ("KRI_12", "kri_12_dq_issues_per_1k_txn"),
    ("KRI_13", "kri_13_avg_incident_closure_days"),
]

KRI_LONG_CTE = "kri_long AS (\n" + "\n  UNION ALL\n".join(
    f"  SELECT {GRAIN_COLS}, '{kid}' AS kri_id, CAST({c} AS DOUBLE) AS kri_value FROM kri_monthly"
    for kid, c in KRI_ID_COLUMNS
) + "\n)"

SCORECARD_CTE = """kri_graded AS (
  SELECT l.year_month, l.region, l.booking_location, l.team, l.product, l.kri_id, l.kri_value,
         t.greenmax, t.ambermax, t.weight,
         CASE WHEN l.kri_value IS NULL OR t.greenmax IS NULL OR t.ambermax IS NULL
                   OR t.direction IS DISTINCT FROM 'Higher is worse' THEN NULL
              WHEN l.kri_value <= t.greenmax THEN 'Green'
              WHEN l.kri_value <= t.ambermax THEN 'Amber'
              ELSE 'Red' END AS traffic_light
  FROM kri_long l
  LEFT JOIN kri_thresholds t ON t.kri_id = l.kri_id
),
kri_scorecard AS (
  SELECT *, CAST(weight AS DOUBLE) * points AS weighted_contribution
  FROM (
    SELECT *, CASE traffic_light WHEN 'Green' THEN 0.0 WHEN 'Amber' THEN 0.5 WHEN 'Red' THEN 1.0 END AS points
    FROM kri_graded
  )
)"""

RISK_SCORE_CTE = """risk_score AS (
  SELECT year_month, region, booking_location, team, product,
         100 * (CAST(SUM(weight * CAST(points AS DECIMAL(2, 1))) FILTER (WHERE points IS NOT NULL AND weight IS NOT NULL)
                     AS DOUBLE)
                / CAST(SUM(weight) FILTER (WHERE points IS NOT NULL AND weight IS NOT NULL) AS DOUBLE)) AS risk_score,
         CAST(COUNT(*) FILTER (WHERE points IS NOT NULL AND weight IS NOT NULL) AS BIGINT) AS graded_kris
  FROM kri_scorecard
  GROUP BY ALL
)"""

SCORE_CTES = (KRI_LONG_CTE, SCORECARD_CTE)

KRI_LONG = _with(KRI_LONG_CTE) + "SELECT * FROM kri_long"
KRI_SCORECARD = _with(*SCORE_CTES) + (
    f"SELECT {GRAIN_COLS}, kri_id, kri_value, greenmax, ambermax, weight, traffic_light, points, "
    "weighted_contribution FROM kri_scorecard"
)
KRI_TRAFFIC_LIGHT = _with(*SCORE_CTES) + (
    f"SELECT {GRAIN_COLS}, kri_id, kri_value, traffic_light, points FROM kri_scorecard"
)
WEIGHTED_CONTRIBUTION = _with(*SCORE_CTES) + (
    f"SELECT {GRAIN_COLS}, kri_id, weight, points, weighted_contribution FROM kri_scorecard"
)
RISK_SCORE_MONTHLY = _with(*SCORE_CTES, RISK_SCORE_CTE) + "SELECT * FROM risk_score"

RISK_TREND = _with(*SCORE_CTES, RISK_SCORE_CTE) + """
SELECT s.year_month, s.region, s.booking_location, s.team, s.product, s.risk_score,
       p.risk_score AS previous_score, s.risk_score - p.risk_score AS change
FROM risk_score s
LEFT JOIN risk_score p
  ON p.region IS NOT DISTINCT FROM s.region AND p.booking_location IS NOT DISTINCT FROM s.booking_location
 AND p.team IS NOT DISTINCT FROM s.team AND p.product IS NOT DISTINCT FROM s.product
 AND p.year_month = CAST(s.year_month - INTERVAL 1 MONTH AS DATE)
"""

KRI_MOM_CHANGE = _with(KRI_LONG_CTE) + """
SELECT s.year_month, s.region, s.booking_location, s.team, s.product, s.kri_id, s.kri_value,
       p.kri_value AS previous_value, s.kri_value - p.kri_value AS change
FROM kri_long s
LEFT JOIN kri_long p
  ON p.region IS NOT DISTINCT FROM s.region AND p.booking_location IS NOT DISTINCT FROM s.booking_location
 AND p.team IS NOT DISTINCT FROM s.team AND p.product IS NOT DISTINCT FROM s.product AND p.kri_id = s.kri_id
 AND p.year_month = CAST(s.year_month - INTERVAL 1 MONTH AS DATE)
"""

RISK_DRILLDOWN = _with(*SCORE_CTES) + """
SELECT year_month,
       CASE WHEN GROUPING(region) = 1 THEN 'total'
            WHEN GROUPING(booking_location) = 1 THEN 'region'
            WHEN GROUPING(team) = 1 THEN 'booking_location'
            WHEN GROUPING(product) = 1 THEN 'team'
            ELSE 'product' END AS level,
       region, booking_location, team, product,
       100 * (CAST(SUM(weight * CAST(points AS DECIMAL(2, 1))) FILTER (WHERE points IS NOT NULL AND weight IS NOT NULL)
                   AS DOUBLE)
              / CAST(SUM(weight) FILTER (WHERE points IS NOT NULL AND weight IS NOT NULL) AS DOUBLE)) AS risk_score,
       CAST(COUNT(*) FILTER (WHERE traffic_light = 'Green') AS BIGINT) AS green_count,
       CAST(COUNT(*) FILTER (WHERE traffic_light = 'Amber') AS BIGINT) AS amber_count,
       CAST(COUNT(*) FILTER (WHERE traffic_light = 'Red') AS BIGINT) AS red_count
FROM kri_scorecard
GROUP BY GROUPING SETS ((year_month), (year_month, region), (year_month, region, booking_location),
                        (year_month, region, booking_location, team),
                        (year_month, region, booking_location, team, product))
"""

TOP_DRIVERS = _with(*SCORE_CTES) + """,
scored AS (
  SELECT year_month, region, booking_location, team, product, kri_id,
         100 * (CAST(CASE WHEN points IS NOT NULL AND weight IS NOT NULL
                          THEN weight * CAST(points AS DECIMAL(2, 1)) END AS DOUBLE)
                / CAST(SUM(CASE WHEN points IS NOT NULL AND weight IS NOT NULL THEN weight END)
                       OVER (PARTITION BY year_month, region, booking_location, team, product) AS DOUBLE))
           AS score_points
  FROM kri_scorecard
)
SELECT year_month, region, booking_location, team, product, kri_id, score_points,
       CAST(row_number() OVER (PARTITION BY year_month, region, booking_location, team, product
                               ORDER BY score_points DESC, kri_id) AS INTEGER) AS rank
FROM scored
WHERE score_points IS NOT NULL AND score_points <> 0
QUALIFY rank <= 3
"""

COLOUR_DISTRIBUTION = _with(*SCORE_CTES) + """
SELECT year_month, kri_id,
       CAST(COUNT(*) FILTER (WHERE traffic_light = 'Green') AS BIGINT) AS green_count,
       CAST(COUNT(*) FILTER (WHERE traffic_light = 'Amber') AS BIGINT) AS amber_count,
       CAST(COUNT(*) FILTER (WHERE traffic_light = 'Red') AS BIGINT) AS red_count,
       CAST(COUNT(*) FILTER (WHERE traffic_light IS NULL) AS BIGINT) AS ungraded_count
FROM kri_scorecard
GROUP BY ALL
"""

TOP_RISK_SLICES = _with(*SCORE_CTES, RISK_SCORE_CTE) + """
SELECT year_month, region, booking_location, team, product, risk_score,
       CAST(row_number() OVER (PARTITION BY year_month
            ORDER BY risk_score DESC, region ASC NULLS FIRST, booking_location ASC NULLS FIRST,
                     team ASC NULLS FIRST, product ASC NULLS FIRST) AS INTEGER) AS rank
FROM risk_score
WHERE risk_score IS NOT NULL
QUALIFY rank <= 10
"""

RED_KRI_STREAKS = _with(*SCORE_CTES) + """,
red AS (
  SELECT region, booking_location, team, product, kri_id, year_month,
         (year(year_month) * 12 + month(year_month))
           - row_number() OVER (PARTITION BY region, booking_location, team, product, kri_id ORDER BY year_month)
           AS run_key
  FROM kri_scorecard
  WHERE traffic_light = 'Red'
),
runs AS (
  SELECT region, booking_location, team, product, kri_id, run_key,
         COUNT(*) AS run_len, MAX(year_month) AS run_end
  FROM red
  GROUP BY ALL
)
SELECT region, booking_location, team, product, kri_id,
       CAST(SUM(run_len) AS BIGINT) AS months_red,
       CAST(MAX(run_len) AS INTEGER) AS longest_red_run,
       arg_max(run_end, run_len * 100000 + (year(run_end) * 12 + month(run_end))) AS longest_run_end
FROM runs
GROUP BY region, booking_location, team, product, kri_id
"""

CALIBRATE_THRESHOLDS = _with(KRI_LONG_CTE) + """
SELECT kri_id, quantile_cont(kri_value, 0.5) AS greenmax, quantile_cont(kri_value, 0.85) AS ambermax
FROM kri_long
WHERE kri_value IS NOT NULL
GROUP BY kri_id
"""

THRESHOLD_RECALIBRATION = _with(KRI_LONG_CTE) + """,
ids AS (SELECT DISTINCT kri_id FROM kri_long),
fresh AS (
  SELECT kri_id, quantile_cont(kri_value, 0.5) AS new_greenmax, quantile_cont(kri_value, 0.85) AS new_ambermax
  FROM kri_long
  WHERE kri_value IS NOT NULL AND year_month BETWEEN DATE '2025-01-01' AND DATE '2025-12-01'
  GROUP BY kri_id
)
SELECT i.kri_id, t.greenmax AS old_greenmax, t.ambermax AS old_ambermax, f.new_greenmax, f.new_ambermax,
       f.new_greenmax - t.greenmax AS green_change, f.new_ambermax - t.ambermax AS amber_change, t.weight
FROM ids i
LEFT JOIN kri_thresholds t ON t.kri_id = i.kri_id
LEFT JOIN fresh f ON f.kri_id = i.kri_id
"""

# --- exceptions -------------------------------------------------------------------------------------

OPEN_AT_CUTOFF_CTE = """open_at_cutoff AS (
  SELECT *, CAST(DATE '2025-12-31' - event_date AS INTEGER) AS age_days
  FROM clean_events
  WHERE close_date IS NULL OR close_date > DATE '2025-12-31'
)"""

FLAGGED_CTE = """flagged AS (
  SELECT event_id, event_type, event_date, close_date, status, region, booking_location, team, product, severity,
         amount_chf, sla_days, due_date, mandatory_fields_missing_count, age_days,
         COALESCE(age_days > sla_days, false) AS over_sla,
         COALESCE(severity IN ('High', 'Critical'), false) AS high_severity,
         COALESCE(event_type = 'Overdue Task' AND due_date < DATE '2025-12-31', false) AS overdue_task,
         COALESCE(mandatory_fields_missing_count > 0, false) AS missing_fields,
         COALESCE(amount_chf > 250000, false) AS high_amount
  FROM open_at_cutoff
)"""

EXCEPTION_CTES = (CURRENT_EVENTS_CTE, CLEAN_EVENTS_CTE, OPEN_AT_CUTOFF_CTE, FLAGGED_CTE)

EXCEPTIONS_AS_OF = _with(*EXCEPTION_CTES) + (
    "SELECT * FROM flagged WHERE over_sla OR high_severity OR overdue_task OR missing_fields OR high_amount"
)

_ITEM_COLS = "event_id, event_type, event_date, region, booking_location, team, product, age_days"
OVER_SLA_ITEMS = _with(*EXCEPTION_CTES) + f"SELECT {_ITEM_COLS}, sla_days FROM flagged WHERE over_sla"
HIGH_SEVERITY_OPEN_ITEMS = _with(*EXCEPTION_CTES) + f"SELECT {_ITEM_COLS}, severity FROM flagged WHERE high_severity"
OVERDUE_TASK_ITEMS = _with(*EXCEPTION_CTES) + f"SELECT {_ITEM_COLS}, due_date FROM flagged WHERE overdue_task"
MISSING_FIELD_ITEMS = _with(*EXCEPTION_CTES) + (
    f"SELECT {_ITEM_COLS}, mandatory_fields_missing_count FROM flagged WHERE missing_fields"
)
HIGH_AMOUNT_ITEMS = _with(*EXCEPTION_CTES) + f"SELECT {_ITEM_COLS}, amount_chf FROM flagged WHERE high_amount"

EXCEPTION_SUMMARY = _with(*EXCEPTION_CTES) + """
SELECT region, booking_location, team, product,
       CAST(COUNT(*) AS BIGINT) AS exceptions,
       CAST(COUNT(*) FILTER (WHERE over_sla) AS BIGINT) AS over_sla,
       CAST(COUNT(*) FILTER (WHERE high_severity) AS BIGINT) AS high_severity,
       CAST(COUNT(*) FILTER (WHERE overdue_task) AS BIGINT) AS overdue_task,
       CAST(COUNT(*) FILTER (WHERE missing_fields) AS BIGINT) AS missing_fields,
       CAST(COUNT(*) FILTER (WHERE high_amount) AS BIGINT) AS high_amount
FROM flagged
WHERE over_sla OR high_severity OR overdue_task OR missing_fields OR high_amount
GROUP BY ALL
"""

OPEN_BACKLOG_AGEING = _with(CURRENT_EVENTS_CTE, CLEAN_EVENTS_CTE, OPEN_AT_CUTOFF_CTE) + """
SELECT region, booking_location, team, product,
       CASE WHEN age_days <= 30 THEN '0-30' WHEN age_days <= 90 THEN '31-90' WHEN age_days <= 180 THEN '91-180'
            WHEN age_days <= 365 THEN '181-365' ELSE '>365' END AS age_bucket,
       CAST(COUNT(*) AS BIGINT) AS items,
       CAST(SUM(amount_chf) AS DECIMAL(28, 2)) AS amount_chf
FROM open_at_cutoff
GROUP BY ALL
"""

# --- data quality -----------------------------------------------------------------------------------

_DQ_RULES = [
    ("Missing BookingLocation", "booking_location IS NULL"),
    ("Missing Product", "product IS NULL"),
    ("Future EventDate", "event_date > DATE '2025-12-31'"),
    ("Negative Amount", "amount_chf < 0"),
    ("Missing Mandatory Fields", "mandatory_fields_missing_count > 0"),
]

DQ_SUMMARY = _with(CURRENT_EVENTS_CTE) + "SELECT issue, cnt FROM (\n" + "\n  UNION ALL\n".join(
    f"  SELECT '{label}' AS issue, CAST(COUNT(*) FILTER (WHERE {cond}) AS BIGINT) AS cnt FROM current_events"
    for label, cond in _DQ_RULES
) + "\n) ORDER BY cnt DESC, issue"

DQ_ISSUES_LONG = _with(CURRENT_EVENTS_CTE) + "\n  UNION ALL\n".join(
    f"SELECT event_id, '{label}' AS issue, region, booking_location, team, product, event_date "
    f"FROM current_events WHERE {cond}"
    for label, cond in _DQ_RULES
)

_DQ_ITEM_COLS = "event_id, region, booking_location, team, product, event_date"
DQ_MISSING_LOCATION = _with(CURRENT_EVENTS_CTE) + f"SELECT {_DQ_ITEM_COLS} FROM current_events WHERE {_DQ_RULES[0][1]}"
DQ_MISSING_PRODUCT = _with(CURRENT_EVENTS_CTE) + f"SELECT {_DQ_ITEM_COLS} FROM current_events WHERE {_DQ_RULES[1][1]}"
DQ_FUTURE_EVENT_DATE = _with(CURRENT_EVENTS_CTE) + f"SELECT {_DQ_ITEM_COLS} FROM current_events WHERE {_DQ_RULES[2][1]}"
DQ_NEGATIVE_AMOUNT = _with(CURRENT_EVENTS_CTE) + (
    f"SELECT {_DQ_ITEM_COLS}, amount_chf FROM current_events WHERE {_DQ_RULES[3][1]}"
)
DQ_MISSING_MANDATORY_FIELDS = _with(CURRENT_EVENTS_CTE) + (
    f"SELECT {_DQ_ITEM_COLS}, mandatory_fields_missing_count FROM current_events WHERE {_DQ_RULES[4][1]}"
)

DQ_RAW_VS_CLEAN = _with(CURRENT_EVENTS_CTE, CLEAN_EVENTS_CTE) + """
SELECT feed_rows, raw_count, clean_count, raw_count - clean_count AS removed_count
FROM (SELECT CAST((SELECT COUNT(*) FROM risk_events) AS BIGINT) AS feed_rows,
             CAST((SELECT COUNT(*) FROM current_events) AS BIGINT) AS raw_count,
             CAST((SELECT COUNT(*) FROM clean_events) AS BIGINT) AS clean_count)
"""

# Distinct versions are counted over whole rows, so this also checks that rows sharing an event id
# and arrival time are copies.
EVENT_KEY_VIOLATIONS = """
WITH per_id AS (
  SELECT event_id, CAST(COUNT(*) AS BIGINT) AS row_count, MIN(ingested_at) AS first_ingested_at,
         MAX(ingested_at) AS last_ingested_at
  FROM risk_events GROUP BY event_id HAVING COUNT(*) > 1
),
versions AS (
  SELECT event_id, CAST(COUNT(*) AS BIGINT) AS distinct_rows FROM (SELECT DISTINCT * FROM risk_events) GROUP BY event_id
)
SELECT p.event_id, p.row_count, v.distinct_rows, p.first_ingested_at, p.last_ingested_at
FROM per_id p JOIN versions v ON v.event_id IS NOT DISTINCT FROM p.event_id
"""

LOCATION_REGION_LOOKUP = _with(CURRENT_EVENTS_CTE) + """
SELECT c.event_id, c.booking_location, c.region, l.region AS dim_region,
       COALESCE(l.region = c.region, false) AS region_matches
FROM current_events c
LEFT JOIN booking_locations l ON l.booking_location = c.booking_location
"""

VOLUME_QUALITY_REPORT = """
WITH v AS (
  SELECT v.*, l.region AS dim_region, l.booking_location IS NOT NULL AS known_loc,
         t.team IS NOT NULL AS known_team, p.product IS NOT NULL AS known_product
  FROM volume_daily v
  LEFT JOIN booking_locations l ON l.booking_location = v.booking_location
  LEFT JOIN teams t ON t.team = v.team
  LEFT JOIN products p ON p.product = v.product
)
SELECT 'Null slice value' AS issue,
       CAST(COUNT(*) FILTER (WHERE region IS NULL OR booking_location IS NULL OR team IS NULL OR product IS NULL)
            AS BIGINT) AS "rows" FROM v
UNION ALL
SELECT 'Null count', CAST(COUNT(*) FILTER (WHERE transactions_count IS NULL OR clients_count IS NULL) AS BIGINT) FROM v
UNION ALL
SELECT 'Zero transactions', CAST(COUNT(*) FILTER (WHERE transactions_count = 0) AS BIGINT) FROM v
UNION ALL
SELECT 'Unknown slice value',
       CAST(COUNT(*) FILTER (WHERE (booking_location IS NOT NULL AND NOT known_loc) OR (team IS NOT NULL AND NOT known_team)
                             OR (product IS NOT NULL AND NOT known_product)) AS BIGINT) FROM v
UNION ALL
SELECT 'Region mismatch', CAST(COUNT(*) FILTER (WHERE known_loc AND NOT COALESCE(region = dim_region, false)) AS BIGINT)
FROM v
UNION ALL
SELECT 'Repeated row',
       CAST((SELECT COUNT(*) FROM volume_daily) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM volume_daily)) AS BIGINT)
"""

SLICE_CONFORMANCE_REPORT = _with(CURRENT_EVENTS_CTE) + """,
vals AS (
  SELECT 'booking_location' AS column_name, booking_location AS value FROM current_events
  UNION ALL SELECT 'team', team FROM current_events
  UNION ALL SELECT 'product', product FROM current_events
  UNION ALL SELECT 'event_type', event_type FROM current_events
  UNION ALL SELECT 'status', status FROM current_events
  UNION ALL SELECT 'severity', severity FROM current_events
),
allowed AS (
  SELECT 'booking_location' AS column_name, booking_location AS value FROM booking_locations
  UNION ALL SELECT 'team', team FROM teams
  UNION ALL SELECT 'product', product FROM products
  UNION ALL SELECT 'event_type', unnest(['Incident', 'Complaint', 'Processing Error', 'High-Risk Transaction',
    'Reconciliation Break', 'Limit Breach', 'Data Quality Issue', 'Overdue Task', 'KYC Review Overdue'])
  UNION ALL SELECT 'status', unnest(['Open', 'Closed'])
  UNION ALL SELECT 'severity', unnest(['Low', 'Medium', 'High', 'Critical'])
)
SELECT column_name, value, CAST(COUNT(*) AS BIGINT) AS events
FROM vals v
WHERE value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM allowed a WHERE a.column_name = v.column_name AND a.value = v.value)
GROUP BY ALL
"""

_CHANGING = """event_type, event_date, close_date, status, booking_location, region, team, product, severity, root_cause,
  amount_chf, is_repeat, mandatory_fields_missing_count, sla_days, due_date, is_substantiated, client_segment, source_system"""

EVENT_HISTORY = f"""
WITH compared AS (
  SELECT *, row({_CHANGING}) AS state, lag(row({_CHANGING})) OVER w AS before, row_number() OVER w AS place
  FROM risk_events
  WINDOW w AS (PARTITION BY event_id ORDER BY ingested_at)
),
opening AS (SELECT * FROM compared WHERE place = 1 OR state IS DISTINCT FROM before)
SELECT event_id, CAST(row_number() OVER w AS INT) AS version, ingested_at AS valid_from, lead(ingested_at) OVER w AS valid_to,
       lead(ingested_at) OVER w IS NULL AS is_current, {_CHANGING}
FROM opening
WINDOW w AS (PARTITION BY event_id ORDER BY ingested_at)
"""

_REPAIRS_CTE = """allowed AS (
  SELECT 'booking_location' AS kind, booking_location AS value FROM booking_locations
  UNION ALL SELECT 'team', team FROM teams
  UNION ALL SELECT 'product', product FROM products
  UNION ALL SELECT 'event_type', unnest(['Incident', 'Complaint', 'Processing Error', 'High-Risk Transaction',
    'Reconciliation Break', 'Limit Breach', 'Data Quality Issue', 'Overdue Task', 'KYC Review Overdue'])
  UNION ALL SELECT 'status', unnest(['Open', 'Closed'])
  UNION ALL SELECT 'severity', unnest(['Low', 'Medium', 'High', 'Critical'])
),
forms AS (
  SELECT kind, lower(trim(nfc_normalize(value), ' ')) AS form, min(value) AS value
  FROM allowed GROUP BY ALL HAVING count(DISTINCT value) = 1
)"""


def _repaired(column: str) -> str:
    known = f"{column} IN (SELECT value FROM allowed WHERE kind = '{column}')"
    match = f"(SELECT f.value FROM forms f WHERE f.kind = '{column}' AND f.form = lower(trim(nfc_normalize({column}), ' ')))"
    return f"CASE WHEN {known} THEN {column} ELSE coalesce({match}, {column}) END AS {column}"


def _wrong(column: str) -> str:
    return f"CASE WHEN {column} NOT IN (SELECT value FROM allowed WHERE kind = '{column}') THEN 1 ELSE 0 END"


_CATEGORIES = ["booking_location", "team", "product", "event_type", "status", "severity"]
_REGION = "coalesce((SELECT l.region FROM booking_locations l WHERE l.booking_location = r.booking_location), r.region) AS region"

CONFORM_FEEDS = _with(CURRENT_EVENTS_CTE, _REPAIRS_CTE) + f""",
repaired AS (SELECT * REPLACE ({", ".join(map(_repaired, _CATEGORIES))}) FROM current_events)
SELECT r.* REPLACE ({_REGION}), CAST({" + ".join(map(_wrong, _CATEGORIES))} AS INT) AS unresolved FROM repaired r
"""

CONFORM_VOLUME = _with(_REPAIRS_CTE) + f""",
repaired AS (SELECT * REPLACE ({", ".join(map(_repaired, _CATEGORIES[:3]))}) FROM volume_daily)
SELECT r.* REPLACE ({_REGION}) FROM repaired r
"""

# --- operational reports ----------------------------------------------------------------------------

LATE_ARRIVAL_REPORT = """
WITH first_rows AS (
  SELECT * FROM risk_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
)
SELECT CAST(date_trunc('month', event_date) AS DATE) AS year_month,
       CAST(COUNT(*) AS BIGINT) AS events,
       CAST(COUNT(*) FILTER (WHERE CAST(ingested_at AS DATE) > last_day(event_date) + 5) AS BIGINT) AS late_events,
       CAST(COUNT(*) FILTER (WHERE CAST(ingested_at AS DATE) > last_day(event_date) + 5) AS DOUBLE) / COUNT(*)
         AS late_share
FROM first_rows
WHERE event_date IS NOT NULL
GROUP BY 1
"""

REPEAT_EVENT_RATE = _with(CURRENT_EVENTS_CTE, CLEAN_EVENTS_CTE) + """
SELECT CAST(date_trunc('month', event_date) AS DATE) AS year_month, region, booking_location, team, product,
       CAST(COUNT(*) AS BIGINT) AS events,
       CAST(SUM(COALESCE(is_repeat, 0)) AS BIGINT) AS repeat_events,
       CAST(SUM(COALESCE(is_repeat, 0)) AS DOUBLE) / COUNT(*) AS repeat_share
FROM clean_events
GROUP BY ALL
"""

LOSS_AMOUNT_BY_REGION_QUARTER = _with(CURRENT_EVENTS_CTE, CLEAN_EVENTS_CTE) + """
SELECT region, CAST(year(event_date) AS VARCHAR) || 'Q' || CAST(quarter(event_date) AS VARCHAR) AS quarter, event_type,
       CAST(COUNT(*) AS BIGINT) AS events,
       CAST(COUNT(amount_chf) AS BIGINT) AS amount_events,
       CAST(SUM(amount_chf) AS DECIMAL(28, 2)) AS total_amount_chf,
       MAX(amount_chf) AS max_amount_chf
FROM clean_events
GROUP BY ALL
"""

# Counts every movement directly from its definition, without using the roll-forward identity.
BACKLOG_ROLLFORWARD = _with(CURRENT_EVENTS_CTE, CLEAN_EVENTS_CTE) + """,
groups AS (SELECT DISTINCT region, booking_location, team, product FROM clean_events),
months AS (
  SELECT DISTINCT CAST(date_trunc('month', date) AS DATE) AS year_month FROM calendar_days WHERE date IS NOT NULL
),
grid AS (
  SELECT g.*, m.year_month, CAST(m.year_month - INTERVAL 1 DAY AS DATE) AS b, last_day(m.year_month) AS d
  FROM groups g CROSS JOIN months m
)
SELECT g.year_month, g.region, g.booking_location, g.team, g.product,
  CAST(COUNT(e.event_id) FILTER (WHERE e.event_date <= g.b AND (e.close_date IS NULL OR e.close_date > g.b)) AS BIGINT)
    AS opening,
  CAST(COUNT(e.event_id) FILTER (WHERE e.event_date > g.b AND e.event_date <= g.d) AS BIGINT) AS opened,
  CAST(COUNT(e.event_id) FILTER (WHERE ((e.event_date <= g.b AND (e.close_date IS NULL OR e.close_date > g.b))
                                     OR (e.event_date > g.b AND e.event_date <= g.d))
                                    AND e.close_date <= g.d) AS BIGINT) AS closed,
  CAST(COUNT(e.event_id) FILTER (WHERE e.event_date <= g.d AND (e.close_date IS NULL OR e.close_date > g.d)) AS BIGINT)
    AS closing
FROM grid g
LEFT JOIN clean_events e
  ON e.region IS NOT DISTINCT FROM g.region AND e.booking_location IS NOT DISTINCT FROM g.booking_location
 AND e.team IS NOT DISTINCT FROM g.team AND e.product IS NOT DISTINCT FROM g.product
GROUP BY g.year_month, g.region, g.booking_location, g.team, g.product
"""

SLA_BREACH_RATE_BY_TEAM = _with(CURRENT_EVENTS_CTE, CLEAN_EVENTS_CTE) + """
SELECT CAST(date_trunc('month', close_date) AS DATE) AS year_month, team,
       CAST(COUNT(*) AS BIGINT) AS closed_events,
       CAST(COUNT(*) FILTER (WHERE close_date - event_date > sla_days) AS BIGINT) AS closed_late,
       CAST(COUNT(*) FILTER (WHERE close_date - event_date > sla_days) AS DOUBLE) / COUNT(*) AS late_share
FROM clean_events
WHERE close_date IS NOT NULL
GROUP BY ALL
"""

CLOSURE_TIME_PERCENTILES = _with(CURRENT_EVENTS_CTE, CLEAN_EVENTS_CTE) + """
SELECT event_type, CAST(year(event_date) AS VARCHAR) || 'Q' || CAST(quarter(event_date) AS VARCHAR) AS quarter,
       CAST(COUNT(*) AS BIGINT) AS closed_events,
       AVG(CAST(close_date - event_date AS DOUBLE)) AS mean_days,
       CAST(quantile_cont(close_date - event_date, 0.5) AS DOUBLE) AS p50_days,
       CAST(quantile_cont(close_date - event_date, 0.9) AS DOUBLE) AS p90_days
FROM clean_events
WHERE close_date IS NOT NULL
GROUP BY ALL
"""

TOP_ROOT_CAUSES = _with(CURRENT_EVENTS_CTE) + """
SELECT event_type, CAST(rank AS INTEGER) AS rank, root_cause, events
FROM (
  SELECT event_type, root_cause, CAST(COUNT(*) AS BIGINT) AS events,
         row_number() OVER (PARTITION BY event_type ORDER BY COUNT(*) DESC, root_cause) AS rank
  FROM current_events
  WHERE root_cause IS NOT NULL
  GROUP BY event_type, root_cause
)
WHERE rank <= 5
"""

CALENDAR_BUILD = """
SELECT CAST(d AS DATE) AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       strftime(d, '%b') AS month_name,
       CAST(year(d) AS VARCHAR) || 'Q' || CAST(quarter(d) AS VARCHAR) AS quarter,
       CAST(weekofyear(d) AS INTEGER) AS week
FROM range((SELECT CAST(MIN(date) AS TIMESTAMP) FROM calendar_days),
           (SELECT CAST(MAX(date) AS TIMESTAMP) FROM calendar_days) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
"""


# --- loads, views, deliveries and streams -----------------------------------------------------------

LOAD_RISK_EVENTS = """
SELECT event_id, event_type, event_date, close_date, status, booking_location, region, team, product, severity,
       root_cause, amount_chf, is_repeat, mandatory_fields_missing_count, sla_days, due_date, is_substantiated,
       client_segment, source_system, ingested_at
FROM risk_events WHERE event_id IS NOT NULL AND ingested_at IS NOT NULL
"""

LOAD_VOLUME_DAILY = """
SELECT date, region, booking_location, team, product, transactions_count, clients_count
FROM volume_daily WHERE date IS NOT NULL
"""

LOAD_REFERENCE_TABLES = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) FILTER (WHERE {key} IS NULL) AS BIGINT) AS null_key_rows,
       CAST((SELECT COUNT(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING COUNT(*) > 1))
            AS BIGINT) AS repeated_key_values
FROM {table}"""
    for table, key in [("kri_thresholds", "kri_id"), ("calendar_days", "date"),
                       ("booking_locations", "booking_location"), ("teams", "team"), ("products", "product")]
)

CURRENT_EVENT_STATE = _with(CURRENT_EVENTS_CTE) + "SELECT * FROM current_events"

MONTHLY_CLOSE_RUN = _with(*SCORE_CTES, RISK_SCORE_CTE) + (
    "SELECT * FROM risk_score WHERE year_month = DATE '2025-12-01'"
)

REPORT_EXPORT = _with(*SCORE_CTES, RISK_SCORE_CTE, *EXCEPTION_CTES) + """
SELECT 'kri_long_graded' AS dataset, CAST((SELECT COUNT(*) FROM kri_scorecard) AS BIGINT) AS row_count
UNION ALL SELECT 'risk_scores', CAST((SELECT COUNT(*) FROM risk_score) AS BIGINT)
UNION ALL SELECT 'exceptions', CAST((SELECT COUNT(*) FROM flagged
                                     WHERE over_sla OR high_severity OR overdue_task OR missing_fields OR high_amount)
                                    AS BIGINT)
UNION ALL SELECT 'dq_summary', CAST(5 AS BIGINT)
UNION ALL SELECT 'dq_issues', CAST((SELECT SUM(n) FROM (""" + "\n  UNION ALL\n".join(
    f"SELECT COUNT(*) AS n FROM current_events WHERE {cond}" for _, cond in _DQ_RULES
) + """)) AS BIGINT)
"""

STREAM_DQ_COUNTS = "\nUNION ALL\n".join(
    f"SELECT CAST(ingested_at AS DATE) AS arrival_date, '{label}' AS issue, CAST(COUNT(*) AS BIGINT) AS \"rows\" "
    f"FROM risk_events WHERE {cond} GROUP BY 1"
    for label, cond in _DQ_RULES
)

STREAM_LATE_ARRIVALS = """
SELECT CAST(date_trunc('month', ingested_at) AS DATE) AS year_month,
       CAST(COUNT(*) AS BIGINT) AS "rows",
       CAST(COUNT(*) FILTER (WHERE event_date IS NOT NULL AND CAST(ingested_at AS DATE) - event_date > 30) AS BIGINT)
         AS late_rows,
       MIN(event_date) FILTER (WHERE event_date IS NOT NULL AND CAST(ingested_at AS DATE) - event_date > 30)
         AS oldest_late_event_date
FROM risk_events
GROUP BY 1
"""

STREAM_ARRIVALS_BY_SOURCE = """
SELECT CAST(date_trunc('day', ingested_at) AS TIMESTAMP) AS window_start, source_system,
       CAST(COUNT(*) AS BIGINT) AS "rows", CAST(COUNT(DISTINCT event_id) AS BIGINT) AS events
FROM risk_events
GROUP BY 1, 2
"""

STREAM_EXCEPTION_ALERTS = """
SELECT event_id, ingested_at AS alert_at, event_type, severity, amount_chf, booking_location
FROM risk_events
WHERE status = 'Open' AND (severity IN ('High', 'Critical') OR amount_chf > 250000)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
"""

# --- escalation and coverage ------------------------------------------------------------------------

KRI_RED_TRANSITIONS = _with(*SCORE_CTES) + """
SELECT s.year_month, s.region, s.booking_location, s.team, s.product, s.kri_id, s.kri_value,
       p.traffic_light AS previous_colour
FROM kri_scorecard s
JOIN kri_scorecard p
  ON p.region IS NOT DISTINCT FROM s.region AND p.booking_location IS NOT DISTINCT FROM s.booking_location
 AND p.team IS NOT DISTINCT FROM s.team AND p.product IS NOT DISTINCT FROM s.product AND p.kri_id = s.kri_id
 AND p.year_month = CAST(s.year_month - INTERVAL 1 MONTH AS DATE)
WHERE s.traffic_light = 'Red' AND p.traffic_light IN ('Green', 'Amber')
"""

VOLUME_COVERAGE_GAPS = _with(CURRENT_EVENTS_CTE, CLEAN_EVENTS_CTE, MONTHLY_VOLUME_CTE) + """
SELECT CAST(date_trunc('month', e.event_date) AS DATE) AS year_month, e.region, e.booking_location, e.team, e.product,
       CAST(COUNT(*) AS BIGINT) AS events
FROM clean_events e
WHERE NOT EXISTS (
  SELECT 1 FROM monthly_volume v
  WHERE v.year_month = CAST(date_trunc('month', e.event_date) AS DATE) AND v.region = e.region
    AND v.booking_location = e.booking_location AND v.team = e.team AND v.product = e.product
)
GROUP BY ALL
"""

# --- acting on the indicators -----------------------------------------------------------------------

_USES = [
    *((kri_id, f"raised AND event_type = '{kind}'", "1") for kri_id, kind in [
        ("KRI_01", "Incident"), ("KRI_03", "Complaint"), ("KRI_05", "Processing Error"), ("KRI_09", "High-Risk Transaction"),
        ("KRI_10", "Reconciliation Break"), ("KRI_11", "Limit Breach"), ("KRI_12", "Data Quality Issue"),
    ]),
    ("KRI_04", "raised AND event_type = 'Complaint' AND is_substantiated <> 0", "is_substantiated"),
    ("KRI_13", "raised AND event_type = 'Incident' AND status = 'Closed' AND close_date IS NOT NULL", "close_date - event_date"),
    ("KRI_02", "waiting AND event_type = 'Incident' AND month_end - event_date > 30", "1"),
    ("KRI_06", "waiting AND month_end - event_date > sla_days", "1"),
    ("KRI_07", "waiting AND event_type = 'Overdue Task' AND due_date < month_end", "1"),
    ("KRI_08", "waiting AND event_type = 'KYC Review Overdue' AND due_date < month_end", "1"),
]

KRI_DRILL_THROUGH = _with(CURRENT_EVENTS_CTE, CLEAN_EVENTS_CTE, MONTHLY_VOLUME_CTE, """pairs AS (
  SELECT v.year_month, e.*, last_day(v.year_month) AS month_end,
         date_trunc('month', e.event_date) = v.year_month AS raised,
         e.event_date <= last_day(v.year_month) AND (e.close_date IS NULL OR e.close_date > last_day(v.year_month))
           AND v.year_month IN (SELECT date_trunc('month', date) FROM calendar_days) AS waiting
  FROM monthly_volume v JOIN clean_events e USING (region, booking_location, team, product)
)""") + "\nUNION ALL\n".join(
    f"SELECT {GRAIN_COLS}, '{kri_id}' AS kri_id, event_id, event_type, CAST({value} AS INTEGER) AS contribution FROM pairs WHERE {counts}"
    for kri_id, counts, value in _USES
)

_BROKEN_RULES = {
    "over_sla": "month_end - event_date > sla_days",
    "high_severity": "severity IN ('High', 'Critical')",
    "overdue_task": "event_type = 'Overdue Task' AND due_date < month_end",
    "missing_fields": "mandatory_fields_missing_count > 0",
    "high_amount": "amount_chf > 250000",
}

EXCEPTION_AGEING_TREND = _with(CURRENT_EVENTS_CTE, CLEAN_EVENTS_CTE, """month_ends AS (
  SELECT DISTINCT last_day(date) AS month_end FROM calendar_days WHERE date IS NOT NULL
), open_events AS (
  SELECT m.month_end, e.* FROM month_ends m JOIN clean_events e
    ON e.event_date <= m.month_end AND (e.close_date IS NULL OR e.close_date > m.month_end)
), broken AS (
""" + "\n  UNION ALL\n".join(f"  SELECT '{rule}' AS rule, * FROM open_events WHERE {broken}" for rule, broken in _BROKEN_RULES.items()) + """
), grid AS (
  SELECT * FROM (SELECT DISTINCT region, booking_location, team, product FROM clean_events), month_ends,
    (SELECT unnest(['over_sla', 'high_severity', 'overdue_task', 'missing_fields', 'high_amount']) AS rule)
), counted AS (
  SELECT g.*, COUNT(b.event_id) AS open_exceptions, AVG(g.month_end - b.event_date) AS avg_age_days
  FROM grid g LEFT JOIN broken b ON b.month_end = g.month_end AND b.rule = g.rule AND b.booking_location = g.booking_location
    AND b.product = g.product AND b.region IS NOT DISTINCT FROM g.region AND b.team IS NOT DISTINCT FROM g.team
  GROUP BY ALL
)""") + """
SELECT CAST(date_trunc('month', c.month_end) AS DATE) AS year_month, c.region, c.booking_location, c.team, c.product, c.rule,
       c.open_exceptions, c.avg_age_days, c.open_exceptions - p.open_exceptions AS change
FROM counted c LEFT JOIN counted p ON p.month_end = date_trunc('month', c.month_end) - INTERVAL 1 DAY AND p.rule = c.rule
  AND p.booking_location = c.booking_location AND p.product = c.product
  AND p.region IS NOT DISTINCT FROM c.region AND p.team IS NOT DISTINCT FROM c.team
"""

EVENT_SURGES = _with(CURRENT_EVENTS_CTE, CLEAN_EVENTS_CTE, """daily AS (
  SELECT event_date, booking_location, event_type, COUNT(*) AS events FROM clean_events GROUP BY ALL
), compared AS (
  SELECT d.event_date, d.booking_location, d.event_type, d.events, COALESCE(SUM(p.events), 0) AS past
  FROM daily d LEFT JOIN daily p ON p.booking_location = d.booking_location AND p.event_type IS NOT DISTINCT FROM d.event_type
    AND p.event_date BETWEEN d.event_date - 28 AND d.event_date - 1
  GROUP BY ALL
)""") + """
SELECT event_date, booking_location, event_type, events, CAST(past AS DOUBLE) / 28 AS usual_events
FROM compared
WHERE events >= 5 AND 28 * events > past AND (28 * events - past) * (28 * events - past) > 252 * past
  AND event_date >= (SELECT MIN(event_date) + 28 FROM clean_events)
"""

OWNER_WORKLIST = _with(*EXCEPTION_CTES, KRI_LONG_CTE, SCORECARD_CTE, """items AS (
  SELECT 'exception' AS item_type, event_id AS item_id, region, booking_location, team, product, event_date AS since
  FROM flagged WHERE over_sla OR high_severity OR overdue_task OR missing_fields OR high_amount
  UNION ALL
  SELECT 'red_kri', n.kri_id, n.region, n.booking_location, n.team, n.product, n.year_month
  FROM kri_scorecard n JOIN kri_scorecard b ON b.kri_id = n.kri_id AND b.region IS NOT DISTINCT FROM n.region
    AND b.booking_location IS NOT DISTINCT FROM n.booking_location AND b.team IS NOT DISTINCT FROM n.team AND b.product IS NOT DISTINCT FROM n.product
  WHERE n.year_month = DATE '2025-12-01' AND b.year_month = DATE '2025-11-01' AND n.traffic_light = 'Red' AND b.traffic_light IN ('Green', 'Amber')
), in_force AS (
  SELECT * FROM slice_owners WHERE valid_from <= DATE '2025-12-31'
  QUALIFY row_number() OVER (PARTITION BY region, booking_location, team, product ORDER BY valid_from DESC, assignment_id DESC) = 1
)""") + """
SELECT i.item_type, i.item_id, i.region, i.booking_location, i.team, i.product, i.since, o.owner
FROM items i LEFT JOIN in_force o USING (region, booking_location, team, product)
"""

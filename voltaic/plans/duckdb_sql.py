"""The jobs' results restated as DuckDB SQL over the raw feeds.

Each constant is one SELECT over views named like the feeds
(ev_sales_feed, market_metrics, charging_sites).  They restate the
cleaning and gold rules independently of the Spark code, so the test
suite can compare the two engines row by row.
"""

from __future__ import annotations

_WS = r"[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]"


def sql_strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def sql_num(x: str) -> str:
    s = sql_strip(x)
    return (
        f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({s} AS DOUBLE) END)"
    )


def sql_date(x: str) -> str:
    return f"CAST(strptime({x}, '%Y-%m-%d') AS DATE)"


MARKET_MEASURES = (
    "ev_penetration_rate, total_population, gdp_per_capita, gasoline_price, incentives_available, "
    "state_subsidy_index, charging_infrastructure_score"
)

_SILVER_CTES = f"""
known AS (SELECT DISTINCT state AS ks FROM market_metrics WHERE state IS NOT NULL),
f AS (
  SELECT e.*, {sql_num('e.battery_capacity')} AS bat, {sql_num('e.charging_time')} AS chg,
         (k.ks IS NOT NULL) AS known
  FROM ev_sales_feed e LEFT JOIN known k ON e.state = k.ks
),
f2 AS (
  SELECT *, (NOT known AND coalesce(manufacturer IN ('Electric', 'Hybrid', 'Plug-in Hybrid'), false)) AS shifted
  FROM f
),
lookup AS (
  SELECT date AS ld, state AS lstate FROM (
    SELECT date, state,
           row_number() OVER (PARTITION BY date ORDER BY landed_at, source_file, line_no) AS rn
    FROM f2 WHERE known AND date IS NOT NULL
  ) WHERE rn = 1
),
rep AS (
  SELECT sale_id, {sql_date('f2.date')} AS date,
    CASE WHEN shifted THEN l.lstate ELSE f2.state END AS state,
    CASE WHEN shifted THEN f2.state ELSE f2.manufacturer END AS manufacturer,
    vehicle_category, vehicle_segment, vehicle_type, fuel_type, sales_amount,
    CASE WHEN shifted THEN CAST(bat AS VARCHAR) ELSE price_range END AS price_range,
    CASE WHEN shifted THEN chg ELSE bat END AS battery_capacity,
    CASE WHEN shifted THEN {sql_num('market_share')} ELSE chg END AS charging_time,
    CASE WHEN shifted THEN NULL ELSE market_share END AS market_share,
    source_file, line_no, landed_at
  FROM f2 LEFT JOIN lookup l ON shifted AND f2.date = l.ld
),
dd AS (SELECT DISTINCT * FROM rep),
silver AS (
  SELECT sale_id, date, state, upper({sql_strip('manufacturer')}) AS manufacturer,
         vehicle_category, vehicle_segment, vehicle_type, fuel_type,
         coalesce({sql_num('sales_amount')}, 0.0) AS sales_amount,
         coalesce({sql_strip('price_range')}, '') AS price_range,
         battery_capacity, charging_time, {sql_num('market_share')} AS market_share,
         source_file, line_no, landed_at
  FROM dd
)"""

_PRICE_CTES = f""",
pr AS (SELECT *, strpos(price_range, '-') AS pos FROM silver),
pp AS (
  SELECT *,
    CASE WHEN pos > 0 THEN {sql_num('substr(price_range, 1, pos - 1)')} END AS lft,
    CASE WHEN pos > 0 THEN {sql_num('substr(price_range, pos + 1)')} END AS rgt
  FROM pr
),
parsed AS (
  SELECT * EXCLUDE (pos),
    CASE WHEN lft IS NOT NULL AND rgt IS NOT NULL THEN (lft + rgt) / 2 ELSE {sql_num('price_range')} END AS parsed_price
  FROM pp
),
med AS (SELECT coalesce(quantile_cont(parsed_price, 0.5), 50000.0) AS fill FROM parsed),
priced AS (SELECT parsed.*, coalesce(parsed_price, fill) AS price FROM parsed, med)"""

_MASTER_CTES = _SILVER_CTES + _PRICE_CTES + f""",
mk AS (SELECT {sql_date('date')} AS mdate, state AS mstate, {MARKET_MEASURES} FROM market_metrics),
ch AS (
  SELECT state AS cstate,
         CAST(coalesce(sum(total_stations), 0) AS BIGINT) AS total_stations,
         CAST(coalesce(sum(fast_chargers), 0) AS BIGINT) AS fast_chargers
  FROM (SELECT DISTINCT * FROM charging_sites) GROUP BY state
),
master AS (
  SELECT p.sale_id, p.date, p.state, p.manufacturer, p.vehicle_category, p.vehicle_segment, p.vehicle_type,
         p.fuel_type, p.sales_amount, p.price_range, p.battery_capacity, p.charging_time, p.market_share,
         p.source_file, p.line_no, p.landed_at, p.price, p.sales_amount * p.price AS revenue,
         {MARKET_MEASURES}, ch.total_stations, ch.fast_chargers,
         CASE WHEN total_population IS NULL OR total_population = 0 THEN NULL
              ELSE p.sales_amount / total_population * 1000 END AS ev_penetration_index,
         p.lft, p.rgt, p.parsed_price
  FROM priced p
  LEFT JOIN mk ON p.state IS NOT DISTINCT FROM mk.mstate AND p.date IS NOT DISTINCT FROM mk.mdate
  LEFT JOIN ch ON p.state = ch.cstate
)"""

MASTER_COLUMNS = (
    "sale_id, date, state, manufacturer, vehicle_category, vehicle_segment, vehicle_type, fuel_type, "
    "sales_amount, price_range, battery_capacity, charging_time, market_share, source_file, line_no, "
    "landed_at, price, revenue, " + MARKET_MEASURES + ", total_stations, fast_chargers, ev_penetration_index"
)

SILVER_SALES_SQL = f"WITH {_SILVER_CTES}\nSELECT * FROM silver"

SILVER_CHARGING_SQL = f"""
SELECT site_id, state, operator, total_stations, fast_chargers, {sql_date('date_installed')} AS date_installed,
       utilization_rate
FROM (SELECT DISTINCT * FROM charging_sites)
"""

SILVER_MARKET_SQL = f"SELECT {sql_date('date')} AS date, state, {MARKET_MEASURES} FROM market_metrics"

MASTER_SQL = f"WITH {_MASTER_CTES}\nSELECT {MASTER_COLUMNS} FROM master"

PRICE_MIDPOINT_SQL = f"""WITH {_SILVER_CTES}{_PRICE_CTES}
SELECT source_file, line_no, price_range, parsed_price, price, parsed_price IS NULL AS imputed FROM priced"""


def _over_master(select: str) -> str:
    return f"WITH {_MASTER_CTES}\n{select}"


STATE_PERFORMANCE_SQL = _over_master("""
SELECT state, sales_amount, revenue, ev_penetration_rate,
       CAST(rank() OVER (ORDER BY sales_amount DESC) AS DOUBLE)
       + (count(*) OVER (PARTITION BY sales_amount) - 1) / 2.0 AS rank
FROM (SELECT state, sum(sales_amount) AS sales_amount, sum(revenue) AS revenue,
             avg(ev_penetration_rate) AS ev_penetration_rate
      FROM master WHERE state IS NOT NULL GROUP BY state)""")

MANUFACTURER_PERFORMANCE_SQL = _over_master("""
SELECT manufacturer, sum(sales_amount) AS sales_amount, sum(revenue) AS revenue, avg(market_share) AS market_share
FROM master WHERE manufacturer IS NOT NULL GROUP BY manufacturer""")

INFRASTRUCTURE_READINESS_SQL = _over_master("""
SELECT state, max(total_stations) AS total_stations, max(fast_chargers) AS fast_chargers,
       avg(ev_penetration_rate) AS ev_penetration_rate,
       CASE WHEN max(total_stations) IS NULL OR max(total_stations) <= 0 THEN 0.0
            ELSE max(fast_chargers) / max(total_stations) END AS fast_charger_ratio
FROM master WHERE state IS NOT NULL GROUP BY state""")

HEADLINE_TOTALS_SQL = _over_master("""
SELECT sum(sales_amount) AS total_sales, sum(revenue) AS total_revenue,
       avg(ev_penetration_rate) * 100 AS avg_penetration_pct
FROM master""")

STATE_LIST_SQL = _over_master("SELECT DISTINCT state FROM master WHERE state IS NOT NULL")

MANUFACTURER_LIST_SQL = _over_master("SELECT DISTINCT manufacturer FROM master WHERE manufacturer IS NOT NULL")

NATIONAL_SALES_TREND_SQL = _over_master("""
SELECT date, sum(sales_amount) AS sales_amount FROM master WHERE date IS NOT NULL GROUP BY date""")

STATE_SALES_TREND_SQL = _over_master("""
SELECT state, date, sum(sales_amount) AS sales_amount
FROM master WHERE date IS NOT NULL AND state IS NOT NULL GROUP BY state, date""")

MONTHLY_SERIES_SQL = _over_master("""
, m AS (SELECT CAST(date_trunc('month', date) AS DATE) AS ds, sum(sales_amount) AS y
        FROM master WHERE date IS NOT NULL GROUP BY 1),
spine AS (SELECT CAST(unnest(generate_series(min(ds), max(ds), INTERVAL 1 MONTH)) AS DATE) AS ds FROM m)
SELECT spine.ds, coalesce(m.y, 0.0) AS y FROM spine LEFT JOIN m USING (ds)""")

MARKET_KPIS_SQL = _over_master("""
, d AS (SELECT date, sum(sales_amount) AS u, sum(revenue) AS r FROM master WHERE date IS NOT NULL GROUP BY date),
lp AS (SELECT max(date) AS l FROM d),
ap AS (SELECT max(date) AS p FROM d, lp WHERE date <= lp.l - INTERVAL 12 MONTH),
st AS (SELECT state, avg(ev_penetration_rate) AS pen, max(total_stations) AS mx
       FROM master, lp WHERE master.date = lp.l AND state IS NOT NULL GROUP BY state),
agg AS (SELECT avg(pen) AS m, sum(mx) AS stations FROM st),
cur AS (SELECT d.u, d.r FROM d, lp WHERE d.date = lp.l),
prev AS (SELECT d.u AS pu FROM d, ap WHERE d.date = ap.p)
SELECT cur.u AS total_sales, cur.r AS total_revenue,
  round_even(CASE WHEN (SELECT pu FROM prev) IS NULL OR (SELECT pu FROM prev) <= 0 THEN 0.0
             ELSE (cur.u - (SELECT pu FROM prev)) / (SELECT pu FROM prev) * 100 END * 100, 0) / 100 AS yoy_growth,
  round_even(agg.m * 100 * 100, 0) / 100 AS avg_penetration,
  round_even(CASE WHEN cur.u <= 0 THEN 0.0 ELSE least(coalesce(agg.stations, 0) / (cur.u / 1000), 250.0) END * 100, 0)
    / 100 AS infrastructure_score,
  CASE WHEN agg.m > 0.085 THEN 'Leaders vs laggards widening' ELSE 'Mostly early-stage adoption' END
    AS market_maturity
FROM cur, agg""")

BENCHMARK_STATES_SQL = _over_master("""
, lp AS (SELECT max(date) AS l FROM master),
st AS (SELECT state, avg(ev_penetration_rate) AS p FROM master, lp
       WHERE master.date = lp.l AND state IS NOT NULL GROUP BY state),
n AS (SELECT avg(p) AS n FROM st)
SELECT state, p AS ev_penetration_rate, (p - n) / greatest(n, 1e-9) * 100 AS vs_national_avg FROM st, n""")

SEGMENT_MIX_SQL = _over_master("""
, lp AS (SELECT max(date) AS l FROM master),
a AS (SELECT coalesce(sum(CASE WHEN vehicle_segment IS NOT NULL THEN sales_amount END), 0) AS d,
             coalesce(sum(CASE WHEN vehicle_segment = '2W' THEN sales_amount END), 0) AS w2,
             coalesce(sum(CASE WHEN vehicle_segment = '4W' THEN sales_amount END), 0) AS w4
      FROM master, lp WHERE master.date = lp.l)
SELECT round_even(w2 / CASE WHEN d = 0 THEN 1 ELSE d END * 1000, 0) / 1000 AS two_wheeler_share,
       round_even(w4 / CASE WHEN d = 0 THEN 1 ELSE d END * 1000, 0) / 1000 AS four_wheeler_share
FROM a, lp WHERE lp.l IS NOT NULL""")

UNKNOWN_STATE_ROWS_SQL = f"""WITH {_SILVER_CTES}
SELECT source_file, line_no, sale_id, state, manufacturer,
       CASE WHEN state IS NULL THEN 'null_state' ELSE 'unknown_state' END AS reason
FROM silver WHERE state IS NULL OR state NOT IN (SELECT ks FROM known)"""

PRICE_TIERS_SQL = _over_master("""
SELECT 'all' AS tier, count(*) AS row_count, avg(price) AS avg_price FROM master
UNION ALL SELECT 'budget', count(*), avg(price) FROM master WHERE price < 40000
UNION ALL SELECT 'mid', count(*), avg(price) FROM master WHERE price >= 40000 AND price < 70000
UNION ALL SELECT 'premium', count(*), avg(price) FROM master WHERE price >= 70000""")

CATEGORY_PROFILE_SQL = _over_master("""
SELECT vehicle_category, vehicle_type, sum(sales_amount) AS sales_amount, sum(revenue) AS revenue,
       avg(price) AS avg_price, avg(battery_capacity) AS avg_battery, avg(charging_time) AS avg_charging_time
FROM master WHERE vehicle_category IS NOT NULL AND vehicle_type IS NOT NULL GROUP BY 1, 2""")

MANUFACTURER_PROFILE_SQL = _over_master("""
, p AS (SELECT manufacturer, sum(sales_amount) AS total_sales, sum(revenue) AS total_revenue,
               avg(price) AS avg_price, avg(battery_capacity) AS avg_battery, avg(charging_time) AS avg_charging_time,
               avg(market_share) AS avg_market_share, count(DISTINCT state) AS states_present
        FROM master WHERE manufacturer IS NOT NULL GROUP BY manufacturer)
SELECT *, total_sales / nullif(sum(total_sales) OVER (), 0) * 100 AS unit_share_pct FROM p""")

_FEATURE_CTES = """
, su AS (SELECT state AS ustate, sum(sales_amount) AS units FROM master WHERE state IS NOT NULL GROUP BY state),
zu AS (SELECT state AS zstate, avg(utilization_rate) AS utilization_rate
       FROM (SELECT DISTINCT * FROM charging_sites) WHERE state IS NOT NULL GROUP BY state),
features AS (
  SELECT master.*, CAST(date_trunc('month', date) AS DATE) AS month_year,
         CASE WHEN lft IS NOT NULL AND rgt IS NOT NULL THEN lft ELSE price END AS price_min,
         CASE WHEN lft IS NOT NULL AND rgt IS NOT NULL THEN rgt ELSE price END AS price_max,
         price AS price_avg,
         CASE WHEN su.units = 0 THEN NULL ELSE total_stations / su.units * 1000 END AS stations_per_1000_ev,
         CASE WHEN total_population = 0 THEN NULL ELSE sales_amount / total_population * 1000 END AS ev_density,
         (1 - ev_penetration_rate) * total_population * gdp_per_capita / 1e9 AS market_potential_score,
         zu.utilization_rate
  FROM master LEFT JOIN su ON master.state = su.ustate LEFT JOIN zu ON master.state = zu.zstate
)"""

ANALYSIS_FEATURES_SQL = _over_master(_FEATURE_CTES + """
SELECT sale_id, source_file, line_no, state, date, month_year, sales_amount, price, price_min, price_max, price_avg,
       stations_per_1000_ev, ev_density, market_potential_score, utilization_rate FROM features""")

STATE_PROFILE_SQL = _over_master(_FEATURE_CTES + """
SELECT state, sum(sales_amount) AS sales_amount, sum(revenue) AS revenue, avg(ev_penetration_rate) AS ev_penetration_rate,
       avg(gdp_per_capita) AS gdp_per_capita, avg(total_stations) AS total_stations,
       avg(stations_per_1000_ev) AS stations_per_1000_ev, avg(ev_density) AS ev_density, avg(price_avg) AS price_avg
FROM features WHERE state IS NOT NULL GROUP BY state""")

PRICING_ANALYSIS_SQL = _over_master(_FEATURE_CTES + """
, g AS (SELECT manufacturer, vehicle_category, vehicle_type, sum(sales_amount) AS total_sales,
               sum(revenue) AS total_revenue, avg(price_avg) AS avg_price, avg(price_min) AS min_price,
               avg(price_max) AS max_price, avg(battery_capacity) AS avg_battery, avg(market_share) AS avg_market_share
        FROM features
        WHERE manufacturer IS NOT NULL AND vehicle_category IS NOT NULL AND vehicle_type IS NOT NULL
        GROUP BY 1, 2, 3)
SELECT *, max_price - min_price AS price_range_width, avg_price / nullif(avg_battery, 0) AS price_per_kwh,
       avg_battery / nullif(avg_price, 0) * 1000 AS value_score FROM g""")

CONSTRAINT_CHECKS_SQL = f"""WITH {_SILVER_CTES},
sm AS ({SILVER_MARKET_SQL}),
sc AS ({SILVER_CHARGING_SQL}),
r AS (
  SELECT 'sales_date_not_null' AS rule_name, count(*) FILTER (WHERE date IS NULL) AS violations FROM silver
  UNION ALL SELECT 'sales_state_not_null', count(*) FILTER (WHERE state IS NULL) FROM silver
  UNION ALL SELECT 'sales_manufacturer_not_null', count(*) FILTER (WHERE manufacturer IS NULL) FROM silver
  UNION ALL SELECT 'sales_units_non_negative', count(*) FILTER (WHERE sales_amount < 0) FROM silver
  UNION ALL SELECT 'sales_share_in_range', count(*) FILTER (WHERE market_share < 0 OR market_share > 1) FROM silver
  UNION ALL SELECT 'sales_battery_positive', count(*) FILTER (WHERE battery_capacity <= 0) FROM silver
  UNION ALL SELECT 'sales_id_unique', count(sale_id) - count(DISTINCT sale_id) FROM silver
  UNION ALL SELECT 'market_penetration_in_range',
    count(*) FILTER (WHERE ev_penetration_rate < 0 OR ev_penetration_rate > 1) FROM sm
  UNION ALL SELECT 'market_key_unique',
    count(*) FILTER (WHERE state IS NOT NULL AND date IS NOT NULL)
    - count(DISTINCT (state, date)) FILTER (WHERE state IS NOT NULL AND date IS NOT NULL) FROM sm
  UNION ALL SELECT 'charging_fast_within_total', count(*) FILTER (WHERE fast_chargers > total_stations) FROM sc
)
SELECT rule_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM r"""

COLUMN_PROFILE_COLUMNS = [
    ("sale_id", "bigint"), ("date", "string"), ("state", "string"), ("manufacturer", "string"),
    ("vehicle_category", "string"), ("vehicle_segment", "string"), ("vehicle_type", "string"),
    ("fuel_type", "string"), ("sales_amount", "string"), ("price_range", "string"),
    ("battery_capacity", "string"), ("charging_time", "string"), ("market_share", "string"),
    ("source_file", "string"), ("line_no", "bigint"), ("landed_at", "timestamp"),
]

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, "
    f"count(*) FILTER (WHERE \"{c}\" IS NULL) * 100.0 / nullif(count(*), 0) AS null_pct FROM ev_sales_feed"
    for c, t in COLUMN_PROFILE_COLUMNS
)

_STATE_PERF_CTE = """
, sp AS (
  SELECT state, sales_amount, revenue, ev_penetration_rate,
         CAST(rank() OVER (ORDER BY sales_amount DESC) AS DOUBLE)
         + (count(*) OVER (PARTITION BY sales_amount) - 1) / 2.0 AS rank
  FROM (SELECT state, sum(sales_amount) AS sales_amount, sum(revenue) AS revenue,
               avg(ev_penetration_rate) AS ev_penetration_rate
        FROM master WHERE state IS NOT NULL GROUP BY state))"""

_MAKER_PERF_CTE = """
, mp AS (
  SELECT manufacturer, sum(sales_amount) AS sales_amount, sum(revenue) AS revenue, avg(market_share) AS market_share
  FROM master WHERE manufacturer IS NOT NULL GROUP BY manufacturer)"""

STATE_LEADERBOARD_SQL = _over_master(_STATE_PERF_CTE + """
SELECT state, sales_amount, revenue, round_even(ev_penetration_rate * 100 * 100, 0) / 100 AS penetration_pct, rank
FROM sp ORDER BY sales_amount DESC, state LIMIT 10""")

MANUFACTURER_LEADERBOARD_SQL = _over_master(_MAKER_PERF_CTE + """
SELECT manufacturer, sales_amount, revenue,
       round_even(sales_amount / nullif(sum(sales_amount) OVER (), 0) * 100 * 10, 0) / 10 AS share_pct
FROM mp ORDER BY sales_amount DESC, manufacturer LIMIT 15""")

TOP_STATES_BY_METRIC_SQL = _over_master(_STATE_PERF_CTE + """
, long AS (
  SELECT 'sales_amount' AS metric, state, sales_amount AS value FROM sp
  UNION ALL SELECT 'revenue', state, revenue FROM sp
  UNION ALL SELECT 'ev_penetration_rate', state, ev_penetration_rate FROM sp)
SELECT metric, CAST(position AS INTEGER) AS position, state, value FROM (
  SELECT *, row_number() OVER (PARTITION BY metric ORDER BY value DESC, state) AS position
  FROM long WHERE value IS NOT NULL) WHERE position <= 5""")

_MONTHLY_STATE_CTE = """
, ms AS (SELECT state, CAST(date_trunc('month', date) AS DATE) AS month_year, sum(sales_amount) AS u, sum(revenue) AS r
         FROM master WHERE state IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2),
bounds AS (SELECT state, min(month_year) AS lo, max(month_year) AS hi FROM ms GROUP BY state),
spine AS (SELECT state, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month_year FROM bounds),
filled AS (SELECT spine.state, spine.month_year, coalesce(ms.u, 0.0) AS sales_amount, coalesce(ms.r, 0.0) AS revenue
           FROM spine LEFT JOIN ms USING (state, month_year)),
msg AS (SELECT *, (sales_amount - lag(sales_amount) OVER w) / nullif(lag(sales_amount) OVER w, 0) * 100
                    AS sales_growth_pct
        FROM filled WINDOW w AS (PARTITION BY state ORDER BY month_year)),
mt AS (SELECT month_year, sum(sales_amount) AS sales_amount, sum(revenue) AS revenue,
              avg(sales_growth_pct) AS avg_growth_pct FROM msg GROUP BY month_year)"""

MONTHLY_STATE_GROWTH_SQL = _over_master(_MONTHLY_STATE_CTE + "\nSELECT * FROM msg")

MONTHLY_TRENDS_SQL = _over_master(_MONTHLY_STATE_CTE + "\nSELECT * FROM mt")

GROWTH_SUMMARY_SQL = _over_master(_MONTHLY_STATE_CTE + """
SELECT avg(avg_growth_pct) AS avg_monthly_growth,
       (SELECT month_year FROM mt WHERE avg_growth_pct IS NOT NULL
        ORDER BY avg_growth_pct DESC, month_year LIMIT 1) AS highest_growth_month,
       (SELECT month_year FROM mt ORDER BY sales_amount DESC, month_year LIMIT 1) AS peak_sales_month
FROM mt""")

LAG12_YOY_SQL = _over_master("""
, d AS (SELECT date, sum(sales_amount) AS sales_amount FROM master WHERE date IS NOT NULL GROUP BY date)
SELECT date, sales_amount, lag(sales_amount, 12) OVER (ORDER BY date) AS last_year,
       (sales_amount - lag(sales_amount, 12) OVER (ORDER BY date))
       / nullif(lag(sales_amount, 12) OVER (ORDER BY date), 0) * 100 AS yoy_pct
FROM d""")

_TRAILING_CAGR_CTE = """
, tr AS (SELECT state, date, sum(sales_amount) AS sales_amount
         FROM master WHERE date IS NOT NULL AND state IS NOT NULL GROUP BY state, date),
rk AS (SELECT *, row_number() OVER (PARTITION BY state ORDER BY date DESC) AS rn,
              count(*) OVER (PARTITION BY state) AS n FROM tr),
cg AS (SELECT state,
         CASE WHEN max(n) < 13 OR max(CASE WHEN rn = 13 THEN sales_amount END) <= 0 THEN 0.0
              ELSE round_even((pow(max(CASE WHEN rn = 1 THEN sales_amount END)
                                   / max(CASE WHEN rn = 13 THEN sales_amount END), 1.0) - 1) * 100 * 100, 0) / 100
         END AS cagr
       FROM rk GROUP BY state)"""

STATE_TRAILING_CAGR_SQL = _over_master(_TRAILING_CAGR_CTE + "\nSELECT * FROM cg")

STATE_SCORECARD_SQL = _over_master(_STATE_PERF_CTE + _TRAILING_CAGR_CTE + """
, ir AS (SELECT state, max(total_stations) AS st FROM master WHERE state IS NOT NULL GROUP BY state)
SELECT sp.state, sp.sales_amount, CAST(coalesce(ir.st, 0) AS BIGINT) AS total_stations, sp.rank,
       coalesce(cg.cagr, 0.0) AS cagr
FROM sp LEFT JOIN ir USING (state) LEFT JOIN cg USING (state)""")

_MAKER_YEARS_CTE = """
, my AS (SELECT manufacturer, CAST(year(date) AS INTEGER) AS year, sum(sales_amount) AS sales_amount
         FROM master WHERE manufacturer IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2)"""

MANUFACTURER_YEARLY_GROWTH_SQL = _over_master(_MAKER_YEARS_CTE + """
SELECT a.manufacturer, a.year, a.sales_amount, b.sales_amount AS prev_sales,
       CASE WHEN b.sales_amount IS NULL OR b.sales_amount = 0 THEN 0.0
            ELSE (a.sales_amount - b.sales_amount) * 100 / b.sales_amount END AS yoy_growth
FROM my a LEFT JOIN my b ON a.manufacturer = b.manufacturer AND b.year = a.year - 1""")

MANUFACTURER_CAGR_SQL = _over_master(_MAKER_YEARS_CTE + """
, b AS (SELECT manufacturer, min(year) AS y0, max(year) AS y1 FROM my GROUP BY manufacturer)
SELECT b.manufacturer, s.sales_amount AS start_sales, e.sales_amount AS end_sales,
       CAST(y1 - y0 AS INTEGER) AS periods,
       CASE WHEN s.sales_amount <= 0 OR y1 - y0 <= 0 THEN 0.0
            ELSE (pow(e.sales_amount / s.sales_amount, 1.0 / (y1 - y0)) - 1) * 100 END AS cagr
FROM b JOIN my s ON s.manufacturer = b.manufacturer AND s.year = y0
       JOIN my e ON e.manufacturer = b.manufacturer AND e.year = y1""")

SCENARIO_PROJECTION_SQL = _over_master("""
, lp AS (SELECT max(date) AS l FROM master)
SELECT 1.2 AS multiplier, sum(sales_amount) AS base_sales, sum(sales_amount) * 1.2 AS projected_sales
FROM master, lp WHERE master.date = lp.l""")

SALES_ANOMALIES_SQL = _over_master("""
, a AS (SELECT state, arg_max(sales_amount, (landed_at, source_file, line_no)) AS last_sales,
               avg(sales_amount) AS mean_sales
        FROM master WHERE state IS NOT NULL GROUP BY state)
SELECT state, last_sales, mean_sales,
       CASE WHEN last_sales > 2 * mean_sales THEN 'high' WHEN last_sales < 0.5 * mean_sales THEN 'soft' END AS anomaly
FROM a""")

CATEGORY_MIX_TOP_STATES_SQL = _over_master("""
, ir AS (SELECT state, max(total_stations) AS st FROM master WHERE state IS NOT NULL GROUP BY state),
top AS (SELECT state FROM ir WHERE st IS NOT NULL ORDER BY st DESC, state LIMIT 8)
SELECT state, vehicle_category, sum(sales_amount) AS sales_amount
FROM master WHERE vehicle_category IS NOT NULL AND state IN (SELECT state FROM top)
GROUP BY 1, 2""")

STATE_SALES_SLICE_SQL = _over_master("""
SELECT sale_id, date, manufacturer, vehicle_segment, sales_amount, price, revenue FROM master
WHERE state = 'Varenna' AND date >= DATE '2024-01-01' AND date <= DATE '2024-12-31'""")

MARKET_OVERVIEW_SQL = _over_master("""
, m AS (SELECT sum(sales_amount) AS total_sales, sum(revenue) AS total_revenue,
               count(DISTINCT state) AS n_states, count(DISTINCT manufacturer) AS n_manufacturers FROM master),
k AS (SELECT avg(ev_penetration_rate) AS avg_penetration FROM market_metrics),
c AS (SELECT CAST(sum(total_stations) AS BIGINT) AS total_stations, avg(utilization_rate) AS avg_utilization
      FROM (SELECT DISTINCT * FROM charging_sites))
SELECT total_sales, total_revenue, total_revenue / nullif(total_sales, 0) AS avg_price, n_states, n_manufacturers,
       avg_penetration, total_stations, avg_utilization
FROM m, k, c""")

_IMPACT_CTE = """
, modes AS (
  SELECT state, incentives_available AS mode_v FROM (
    SELECT state, incentives_available,
           row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, incentives_available) AS rn
    FROM features WHERE state IS NOT NULL AND incentives_available IS NOT NULL
    GROUP BY state, incentives_available) WHERE rn = 1),
ii AS (
  SELECT f.state, sum(sales_amount) AS sales_amount, avg(ev_penetration_rate) AS ev_penetration_rate,
         avg(total_stations) AS total_stations, avg(stations_per_1000_ev) AS stations_per_1000_ev,
         avg(utilization_rate) AS utilization_rate, avg(gdp_per_capita) AS gdp_per_capita,
         avg(gasoline_price) AS gasoline_price, avg(market_potential_score) AS market_potential_score,
         CAST(coalesce(any_value(modes.mode_v), 0) AS BIGINT) AS incentive_mode
  FROM features f LEFT JOIN modes USING (state) WHERE f.state IS NOT NULL GROUP BY f.state)"""

INFRASTRUCTURE_IMPACT_SQL = _over_master(_FEATURE_CTES + _IMPACT_CTE + """
SELECT state, sales_amount, ev_penetration_rate, total_stations, stations_per_1000_ev, utilization_rate,
       gdp_per_capita, incentive_mode, sales_amount / nullif(total_stations, 0) AS station_efficiency,
       stations_per_1000_ev * utilization_rate * (1 + incentive_mode) AS infrastructure_score
FROM ii""")

INCENTIVE_IMPACT_SQL = _over_master(_FEATURE_CTES + _IMPACT_CTE + """
SELECT avg(ev_penetration_rate) FILTER (WHERE incentive_mode = 1) AS with_incentive,
       avg(ev_penetration_rate) FILTER (WHERE incentive_mode = 0) AS without_incentive,
       avg(ev_penetration_rate) FILTER (WHERE incentive_mode = 1)
       - avg(ev_penetration_rate) FILTER (WHERE incentive_mode = 0) AS uplift
FROM ii""")

UNDERSERVED_STATES_SQL = _over_master(_FEATURE_CTES + _IMPACT_CTE + """
SELECT state, stations_per_1000_ev, (SELECT avg(stations_per_1000_ev) FROM ii) AS target
FROM ii WHERE stations_per_1000_ev < 1.0""")

GROWTH_POTENTIAL_SQL = _over_master(_FEATURE_CTES + _IMPACT_CTE + """
SELECT state, ev_penetration_rate AS market_saturation, gdp_per_capita, gasoline_price, incentive_mode,
       market_potential_score,
       (1 - ev_penetration_rate) * gdp_per_capita / 1000 * (1 + incentive_mode) * gasoline_price AS growth_potential
FROM ii""")

_GAP_CTE = """
, gap AS (
  SELECT state, avg(total_stations) AS total_stations, sum(sales_amount) AS sales_amount FROM master
  WHERE state IS NOT NULL GROUP BY state),
gp AS (
  SELECT *, CASE WHEN total_stations IS NULL THEN NULL
                 WHEN sales_amount = 0 THEN CASE WHEN total_stations > 0 THEN 0.0 END
                 ELSE greatest(0.0, 2.0 - total_stations / sales_amount * 1000) END AS infrastructure_gap
  FROM gap)"""

INFRASTRUCTURE_GAP_SQL = _over_master(_GAP_CTE + "\nSELECT * FROM gp")

OPPORTUNITY_SCORE_SQL = _over_master(_FEATURE_CTES + _IMPACT_CTE + _GAP_CTE + """
, g AS (SELECT ii.state, (1 - ev_penetration_rate) * gdp_per_capita / 1000 * (1 + incentive_mode) * gasoline_price
                 AS x_growth, market_potential_score AS x_market, gp.infrastructure_gap AS x_gap,
               gdp_per_capita AS x_gdp
        FROM ii LEFT JOIN gp USING (state)),
s AS (SELECT avg(x_growth) AS mg, stddev_pop(x_growth) AS sg, avg(x_market) AS mm, stddev_pop(x_market) AS sm,
             avg(x_gap) AS mgap, stddev_pop(x_gap) AS sgap, avg(x_gdp) AS md, stddev_pop(x_gdp) AS sd FROM g),
z AS (SELECT state,
        CASE WHEN x_growth IS NULL THEN NULL WHEN sg = 0 THEN 0.0 ELSE (x_growth - mg) / sg END AS z_growth,
        CASE WHEN x_market IS NULL THEN NULL WHEN sm = 0 THEN 0.0 ELSE (x_market - mm) / sm END AS z_market,
        CASE WHEN x_gap IS NULL THEN NULL WHEN sgap = 0 THEN 0.0 ELSE (x_gap - mgap) / sgap END AS z_gap,
        CASE WHEN x_gdp IS NULL THEN NULL WHEN sd = 0 THEN 0.0 ELSE (x_gdp - md) / sd END AS z_gdp
      FROM g, s)
SELECT *, z_growth + z_market + z_gap + z_gdp AS opportunity_score FROM z""")

_PROFILE_CTE = """
, mprof AS (
  SELECT manufacturer, sum(sales_amount) AS total_sales, sum(revenue) AS total_revenue, avg(price) AS avg_price,
         avg(battery_capacity) AS avg_battery, avg(charging_time) AS avg_charging_time,
         avg(market_share) AS avg_market_share, count(DISTINCT state) AS states_present
  FROM master WHERE manufacturer IS NOT NULL GROUP BY manufacturer),
cl AS (
  SELECT mprof.*, total_sales / nullif(sum(total_sales) OVER (), 0) * 100 AS unit_share_pct,
         avg_battery / nullif(avg_charging_time, 0) AS tech_leadership,
         CASE WHEN avg_price IS NULL THEN NULL
              WHEN max(avg_price) OVER () = min(avg_price) OVER () THEN 'Mid-Range'
              WHEN avg_price <= min(avg_price) OVER () + (max(avg_price) OVER () - min(avg_price) OVER ()) / 3
                THEN 'Economy'
              WHEN avg_price <= min(avg_price) OVER () + 2 * ((max(avg_price) OVER () - min(avg_price) OVER ()) / 3)
                THEN 'Mid-Range'
              ELSE 'Premium' END AS price_position
  FROM mprof)"""

COMPETITIVE_LANDSCAPE_SQL = _over_master(_PROFILE_CTE + "\nSELECT * FROM cl")

_PRICING_CTE = """
, pa AS (
  SELECT *, max_price - min_price AS price_range_width, avg_price / nullif(avg_battery, 0) AS price_per_kwh,
         avg_battery / nullif(avg_price, 0) * 1000 AS value_score
  FROM (SELECT manufacturer, vehicle_category, vehicle_type, sum(sales_amount) AS total_sales,
               sum(revenue) AS total_revenue, avg(price_avg) AS avg_price, avg(price_min) AS min_price,
               avg(price_max) AS max_price, avg(battery_capacity) AS avg_battery,
               avg(market_share) AS avg_market_share
        FROM features
        WHERE manufacturer IS NOT NULL AND vehicle_category IS NOT NULL AND vehicle_type IS NOT NULL
        GROUP BY 1, 2, 3)),
rk AS (SELECT manufacturer, avg(price_per_kwh) AS avg_price_per_kwh FROM pa
       WHERE price_per_kwh IS NOT NULL GROUP BY manufacturer)"""

PRICE_PER_KWH_RANKING_SQL = _over_master(_FEATURE_CTES + _PRICING_CTE + """
SELECT manufacturer, avg_price_per_kwh,
       CAST(row_number() OVER (ORDER BY avg_price_per_kwh, manufacturer) AS INTEGER) AS position
FROM rk""")

PRICING_SUMMARY_SQL = _over_master(_FEATURE_CTES + _PRICING_CTE + """
SELECT avg(price_range_width) AS avg_range_width, avg(price_per_kwh) AS avg_price_per_kwh,
       min(value_score) AS min_value_score, max(value_score) AS max_value_score,
       (SELECT vehicle_category FROM pa WHERE total_sales IS NOT NULL
        ORDER BY total_sales DESC, manufacturer, vehicle_category, vehicle_type LIMIT 1) AS top_category
FROM pa""")

MARKET_LEADERS_SQL = _over_master(_FEATURE_CTES + _PROFILE_CTE + _PRICING_CTE + """
, t AS (
  SELECT 'market_leader' AS title, manufacturer, total_sales AS value FROM cl
  UNION ALL SELECT 'premium_brand', manufacturer, avg_price FROM cl
  UNION ALL SELECT 'best_battery', manufacturer, avg_battery FROM cl
  UNION ALL SELECT 'widest_reach', manufacturer, CAST(states_present AS DOUBLE) FROM cl
  UNION ALL SELECT 'tech_leader', manufacturer, tech_leadership FROM cl
  UNION ALL SELECT 'lowest_price_per_kwh', manufacturer, -avg_price_per_kwh FROM rk)
SELECT title, manufacturer, CASE WHEN title = 'lowest_price_per_kwh' THEN -value ELSE value END AS value FROM (
  SELECT *, row_number() OVER (PARTITION BY title ORDER BY value DESC, manufacturer) AS rn
  FROM t WHERE value IS NOT NULL) WHERE rn = 1""")

PRICE_QUARTILES_BY_CATEGORY_SQL = _over_master("""
SELECT vehicle_category, count(*) AS n, min(price) AS min_price, quantile_cont(price, 0.25) AS q1_price,
       quantile_cont(price, 0.5) AS median_price, quantile_cont(price, 0.75) AS q3_price, max(price) AS max_price
FROM master WHERE vehicle_category IS NOT NULL AND price IS NOT NULL GROUP BY vehicle_category""")

PENETRATION_QUARTILES_SQL = f"""
SELECT incentives_available, count(*) AS n, min(ev_penetration_rate) AS min_rate,
       quantile_cont(ev_penetration_rate, 0.25) AS q1_rate, quantile_cont(ev_penetration_rate, 0.5) AS median_rate,
       quantile_cont(ev_penetration_rate, 0.75) AS q3_rate, max(ev_penetration_rate) AS max_rate
FROM ({SILVER_MARKET_SQL})
WHERE incentives_available IS NOT NULL AND ev_penetration_rate IS NOT NULL GROUP BY incentives_available"""

CATEGORY_ROLLUP_SQL = _over_master("""
, cp AS (SELECT vehicle_category, vehicle_type, sum(sales_amount) AS sales_amount, avg(price) AS avg_price
         FROM master WHERE vehicle_category IS NOT NULL AND vehicle_type IS NOT NULL GROUP BY 1, 2)
SELECT 'category' AS level, vehicle_category AS name, sum(sales_amount) AS sales_amount,
       CAST(NULL AS DOUBLE) AS mean_group_price FROM cp GROUP BY vehicle_category
UNION ALL
SELECT 'type', vehicle_type, CAST(NULL AS DOUBLE), avg(avg_price) FROM cp GROUP BY vehicle_type""")

STATE_REPORT_EXPORT_SQL = _over_master(_STATE_PERF_CTE + """
SELECT state, sales_amount / 1e3 AS units_thousands, revenue / 1e7 AS revenue_crore, revenue / 1e9 AS revenue_billion,
       CASE WHEN ev_penetration_rate IS NULL THEN NULL
            ELSE printf('%.2f', round_even(ev_penetration_rate * 100 * 100, 0) / 100) || '%' END AS penetration_pct,
       rank
FROM sp""")

HOLDOUT_IDS_SQL = _over_master("SELECT DISTINCT sale_id FROM master WHERE sale_id IS NOT NULL")

TABLE_FRESHNESS_SQL = f"""WITH {_SILVER_CTES}
SELECT 'ev_sales_feed' AS table_name, max(date) AS latest_date,
       CAST(current_date - max(date) AS INTEGER) AS age_days FROM silver
UNION ALL
SELECT 'market_metrics', max({sql_date('date')}), CAST(current_date - max({sql_date('date')}) AS INTEGER)
FROM market_metrics
UNION ALL
SELECT 'charging_sites', max({sql_date('date_installed')}),
       CAST(current_date - max({sql_date('date_installed')}) AS INTEGER) FROM charging_sites"""

_CORR_COLUMNS = [
    "sales_amount", "revenue", "market_share", "battery_capacity", "price_avg", "ev_penetration_rate",
    "gdp_per_capita", "gasoline_price", "total_stations", "stations_per_1000_ev", "ev_density",
]

CORRELATION_MATRIX_SQL = _over_master(_FEATURE_CTES + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
    f"CASE WHEN count(*) FILTER (WHERE \"{a}\" IS NOT NULL AND \"{b}\" IS NOT NULL) >= 2 "
    f"AND regr_sxx(\"{a}\", \"{b}\") > 0 AND regr_syy(\"{a}\", \"{b}\") > 0 "
    f"THEN {'1.0' if a == b else f'regr_sxy(\"{a}\", \"{b}\") / sqrt(regr_sxx(\"{a}\", \"{b}\") * regr_syy(\"{a}\", \"{b}\"))'} "
    f"END AS r FROM features"
    for a in _CORR_COLUMNS for b in _CORR_COLUMNS
))

SALES_DRIVERS_SQL = f"""SELECT feature, r, CAST(row_number() OVER (ORDER BY r DESC, feature) AS INTEGER) AS position
FROM (SELECT col_b AS feature, r FROM ({CORRELATION_MATRIX_SQL.replace('WITH ', 'WITH ', 1)})
      WHERE col_a = 'sales_amount' AND col_b <> 'sales_amount' AND r IS NOT NULL AND abs(r) > 0.3)"""

_FEED_COLUMNS = [c for c, _ in COLUMN_PROFILE_COLUMNS]
_MASTER_COLUMN_LIST = [c.strip() for c in MASTER_COLUMNS.split(",")]


def _quality_select(name: str, source: str, cols: list[str]) -> str:
    nulls = " + ".join(f'CAST("{c}" IS NULL AS BIGINT)' for c in cols)
    n = len(cols)
    return f"""SELECT '{name}' AS table_name, rows AS total_rows, CAST({n} AS INTEGER) AS total_columns,
       null_cells, rows - distinct_rows AS duplicate_rows,
       CASE WHEN rows = 0 THEN 100.0 ELSE round_even(greatest(0.0, 100 - 100.0 * null_cells / (rows * {n})
            - 100.0 * (rows - distinct_rows) / rows) * 100, 0) / 100 END AS quality_score
FROM (SELECT count(*) AS rows, coalesce(sum({nulls}), 0) AS null_cells,
             (SELECT count(*) FROM (SELECT DISTINCT * FROM {source})) AS distinct_rows FROM {source})"""


QUALITY_GATE_SQL = _over_master(f""", mview AS (SELECT {MASTER_COLUMNS} FROM master),
q AS ({_quality_select('ev_sales_feed', 'ev_sales_feed', _FEED_COLUMNS)}
      UNION ALL {_quality_select('master', 'mview', _MASTER_COLUMN_LIST)})
SELECT *, quality_score >= 90 AS passed FROM q""")

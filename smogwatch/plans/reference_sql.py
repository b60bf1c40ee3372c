"""Reference SQL (DuckDB) of the jobs, over the landed tables registered as views.

Each statement states what a query returns, independently of the Spark plans, and
the tests compare the two. Report statements fix ``as_of`` at 2025-01-01T00:00:00Z
(the latest landed run of the test tables), so the trailing-six-month cutoff is
2024-07-01T00:00:00Z. Means are computed in whole hundredths (or thousandths for
unrounded readings, which carry at most three decimals) so rounding is exact.
"""

from __future__ import annotations



def clean_sensors_sql(column: str) -> str:
    """Cleaned sensor list of a raw JSON text column."""
    return CLEAN_SENSORS.replace("sensors", column)


CLEAN_SENSORS = """CASE WHEN json_valid(sensors) AND json_type(sensors) = 'ARRAY' THEN
            '[' || array_to_string(list_transform(
                list_filter(from_json(sensors, '["JSON"]'),
                    lambda e: json_type(e) = 'OBJECT' AND json_type(e, '$.id') IS NOT NULL
                              AND json_type(e, '$.id') <> 'NULL'),
                lambda e: '{"id":' || json_extract(e, '$.id')::VARCHAR || ',"name":'
                          || coalesce(json_extract(e, '$.name')::VARCHAR, 'null') || '}'), ',') || ']'
        ELSE '[]' END"""

# Locations and sensors and the pieces they are built from, as a chain of CTEs.
LOCATION_CTES = """
WITH
lp AS (
    SELECT DISTINCT ON (country_id, fetched_at, id_from, id_to, page) *
    FROM location_pages WHERE country_id = 155
),
lp_fe AS (
    SELECT *, MIN(CASE WHEN coalesce(len(results), 0) = 0 THEN page END)
        OVER (PARTITION BY country_id, id_from, id_to, run_id) AS first_empty
    FROM lp
),
loc_rec AS (
    SELECT country_id, id_from, id_to, run_id, page,
           unnest(range(1, len(results) + 1)) AS position, unnest(results) AS r
    FROM lp_fe
    WHERE (first_empty IS NULL OR page < first_empty) AND len(results) > 0
),
flat_loc AS (
    SELECT r.id AS location_id, r.name AS name, r.locality AS locality,
           r.country.code AS country_code, r.country.name AS country_name,
           r.coordinates.latitude AS latitude, r.coordinates.longitude AS longitude,
           r.sensors AS sensors, r.timezone AS timezone, r.isMobile AS is_mobile,
           r.datetimeFirst.utc AS first_updated_utc, r.datetimeLast.utc AS last_updated_utc
    FROM loc_rec
),
geo_latest AS (
    SELECT latitude, longitude, arg_max(address, looked_up_at) AS address,
           max(looked_up_at) AS looked_up_at
    FROM geocode_lookups WHERE status = 200 AND address IS NOT NULL
    GROUP BY latitude, longitude
),
addresses AS (
    SELECT latitude, longitude, looked_up_at,
           coalesce(nullif(address.city, ''), nullif(address.town, ''), nullif(address.village, ''),
                    nullif(address.municipality, ''), address.county) AS city,
           address.state AS state
    FROM geo_latest
),
keyed_loc AS (
    SELECT *,
        CASE WHEN latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude)
             THEN NULL ELSE round(latitude, 5) END AS lat5,
        CASE WHEN latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude)
             THEN NULL ELSE round(longitude, 5) END AS lon5
    FROM flat_loc
),
enriched AS (
    SELECT k.*, a.city AS city, a.state AS state
    FROM keyed_loc k LEFT JOIN addresses a ON a.latitude = k.lat5 AND a.longitude = k.lon5
),
bronze_locations AS (
    SELECT location_id, name, locality, city, state, country_code, country_name,
        {clean_sensors} AS sensors,
        timezone, CAST(is_mobile AS VARCHAR) AS is_mobile, first_updated_utc, last_updated_utc
    FROM enriched
),
listing_lists AS (
    SELECT location_id, list_filter(list_transform(from_json(sensors, '["JSON"]'),
               lambda e: {'id': TRY_CAST(json_extract_string(e, '$.id') AS BIGINT),
                          'name': json_extract_string(e, '$.name')}),
               lambda x: x.id IS NOT NULL) AS ents
    FROM bronze_locations
),
listing AS (
    SELECT location_id, unnest(range(1, len(ents) + 1)) AS position, unnest(ents) AS e
    FROM listing_lists WHERE len(ents) > 0
),
pairs AS (SELECT DISTINCT location_id, e.id AS sensor_id FROM listing),
sp AS (
    SELECT DISTINCT ON (fetched_at, page, sensor_id) *
    FROM sensor_pages WHERE sensor_id IN (SELECT sensor_id FROM pairs)
),
sp_latest AS (
    SELECT * FROM sp WHERE len(results) > 0
    QUALIFY run_id = max(run_id) OVER (PARTITION BY sensor_id)
),
sen_rec AS (SELECT sensor_id AS requested, unnest(results) AS r FROM sp_latest),
bronze_sensors AS (
    SELECT r.id AS sensor_id, r.name AS name, r.parameter.id AS parameter_id,
           r.parameter.name AS parameter_name, r.parameter.units AS units,
           r.parameter.displayName AS parameter_display_name,
           r.datetimeFirst.utc AS first_updated_utc, r.datetimeLast.utc AS last_updated_utc,
           r.coverage.expectedCount AS coverage_expected_count,
           r.coverage.observedCount AS coverage_observed_count,
           r.coverage.percentComplete AS coverage_percent_complete,
           r.coverage.percentCoverage AS coverage_percent_coverage,
           r.coverage.datetimeFrom.utc AS coverage_from_utc, r.coverage.datetimeTo.utc AS coverage_to_utc,
           r.latest.datetime.utc AS latest_datetime_utc, r.latest.value AS latest_value,
           r.latest.coordinates.latitude AS latest_lat, r.latest.coordinates.longitude AS latest_lon,
           r.summary.min AS summary_min, r.summary.max AS summary_max,
           r.summary.avg AS summary_avg, r.summary.sd AS summary_sd,
           p.location_id AS location_id
    FROM sen_rec JOIN pairs p ON p.sensor_id = sen_rec.requested
),
"""


def measurement_ctes(suffix: str = "", run_id: int | None = None, pages: str = "measurement_pages") -> str:
    """The measurement chain as CTEs whose names end in ``suffix``; ``run_id`` keeps one run."""
    where = "" if run_id is None else f"WHERE run_id = {int(run_id)}"
    return MEASUREMENT_TEMPLATE.format(s=suffix, where=where, pages=pages)


MEASUREMENT_TEMPLATE = """
mp{s} AS (
    SELECT DISTINCT ON (datetime_from, datetime_to, fetched_at, page, sensor_id) *
    FROM {pages} {where}
),
mp_fe{s} AS (
    SELECT *, MIN(CASE WHEN coalesce(len(results), 0) = 0 THEN page END)
        OVER (PARTITION BY sensor_id, datetime_from, datetime_to, run_id) AS first_empty
    FROM mp{s}
),
mrec{s} AS (
    SELECT location_id, sensor_id, run_id, datetime_from, datetime_to, page,
           unnest(range(1, len(results) + 1)) AS position, unnest(results) AS r
    FROM mp_fe{s}
    WHERE (first_empty IS NULL OR page < first_empty) AND len(results) > 0
),
mrec_in{s} AS (
    SELECT * FROM mrec{s}
    WHERE r.period.datetimeFrom.utc IS NOT NULL
      AND CAST(r.period.datetimeFrom.utc AS TIMESTAMPTZ) >= CAST(datetime_from AS TIMESTAMPTZ)
      AND CAST(r.period.datetimeFrom.utc AS TIMESTAMPTZ) < CAST(datetime_to AS TIMESTAMPTZ)
),
flat_m{s} AS (
    SELECT sensor_id, r.period.datetimeFrom.utc AS period_datetime_from,
           CASE WHEN isnan(r.value) THEN NULL ELSE r.value END AS value,
           r.parameter.name AS parameter_name, r.parameter.id AS parameter_id,
           r.parameter.units AS units, r.period.datetimeTo.utc AS period_datetime_to,
           r.summary.min AS summary_min, r.summary.q02 AS summary_q02, r.summary.q25 AS summary_q25,
           r.summary.median AS summary_median, r.summary.q75 AS summary_q75,
           r.summary.q98 AS summary_q98, r.summary.max AS summary_max,
           r.summary.avg AS summary_avg, r.summary.sd AS summary_sd,
           location_id, run_id
    FROM mrec_in{s}
),
m_rows{s} AS (
    SELECT f.* FROM flat_m{s} f
    SEMI JOIN pairs p ON p.location_id = f.location_id AND p.sensor_id = f.sensor_id
    WHERE f.parameter_name = 'pm25'
),
bronze_measurements{s} AS (
    SELECT sensor_id, period_datetime_from, value, parameter_name, parameter_id, units,
           period_datetime_to, summary_min, summary_q02, summary_q25, summary_median,
           summary_q75, summary_q98, summary_max, summary_avg, summary_sd, location_id
    FROM m_rows{s}
    QUALIFY run_id = max(run_id) OVER (PARTITION BY sensor_id, period_datetime_from)
),
"""


READING_CTES = """
readings AS (
    SELECT m.sensor_id, m.location_id, m.value, l.city, l.state
    FROM bronze_measurements m
    SEMI JOIN bronze_sensors s ON s.location_id = m.location_id AND s.sensor_id = m.sensor_id
    JOIN bronze_locations l ON l.location_id = m.location_id
    WHERE m.parameter_name = 'pm25'
      AND CAST(m.period_datetime_to AS TIMESTAMPTZ) >= TIMESTAMPTZ '2024-07-01 00:00:00+00'
),
cents AS (
    SELECT *, CAST(ROUND(CAST(CAST(value AS VARCHAR) AS DECIMAL(38, 18)), 2) * 100 AS BIGINT) AS c,
           CAST(ROUND(CAST(CAST(value AS VARCHAR) AS DECIMAL(38, 18)) * 1000, 0) AS BIGINT) AS t
    FROM readings
)
"""


LOCATION_CTES = LOCATION_CTES.replace("{clean_sensors}", CLEAN_SENSORS)
BRONZE_CTES = LOCATION_CTES + measurement_ctes() + READING_CTES


def _half_away(num: str, den: str) -> str:
    """Integer ``num / den`` rounded half away from zero (den > 0)."""
    return f"(sign({num}) * ((2 * abs({num}) + ({den})) // (2 * ({den}))))"


def _hundredths_to_decimal(expr: str) -> str:
    return f"CAST(CAST({expr} AS DECIMAL(30, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(28, 2))"


def _rounded_mean_report(group: list[str], order_name: str) -> str:
    cols = ", ".join(group)
    mean = _hundredths_to_decimal(_half_away("s", "n"))
    return f"""
, g AS (SELECT {cols}, COUNT(*) AS sample_count, COUNT(c) AS n, SUM(c) AS s FROM cents GROUP BY {cols})
SELECT {cols}, CASE WHEN n > 0 THEN {mean} END AS avg_pm25, CAST(sample_count AS BIGINT) AS sample_count,
       CAST(RANK() OVER (ORDER BY CASE WHEN n > 0 THEN CAST(s AS DOUBLE) / n END DESC NULLS FIRST) AS BIGINT)
           AS pollution_rank
FROM g
ORDER BY pollution_rank, avg_pm25 DESC NULLS FIRST, {order_name} NULLS LAST
"""


def _aqi_report(group: str) -> str:
    mean = _hundredths_to_decimal(_half_away("t_sum", "10 * n"))
    bands = """CASE WHEN avg_pm25 <= 9.0 THEN {0} WHEN avg_pm25 <= 35.4 THEN {1}
            WHEN avg_pm25 <= 55.4 THEN {2} WHEN avg_pm25 <= 125.4 THEN {3}
            WHEN avg_pm25 <= 225.4 THEN {4} ELSE {5} END"""
    labels = bands.format(
        "'Good'", "'Moderate'", "'Unhealthy for Sensitive Groups'", "'Unhealthy'", "'Very Unhealthy'", "'Hazardous'"
    )
    orders = bands.format(1, 2, 3, 4, 5, 6)
    return f"""
, g AS (SELECT {group}, COUNT(*) AS sample_count, COUNT(t) AS n, SUM(t) AS t_sum FROM cents GROUP BY {group}),
m AS (SELECT {group}, sample_count, CASE WHEN n > 0 THEN {mean} END AS avg_pm25 FROM g)
SELECT {group}, avg_pm25, CAST(sample_count AS BIGINT) AS sample_count,
       {labels} AS aqi_category, CAST({orders} AS INTEGER) AS aqi_category_order,
       CAST(RANK() OVER (ORDER BY avg_pm25 DESC NULLS FIRST) AS BIGINT) AS pollution_rank,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS updated_at
FROM m
ORDER BY pollution_rank, avg_pm25 DESC NULLS FIRST, {group} NULLS LAST
"""


VARIABILITY = f"""
, g AS (SELECT city, COUNT(*) AS sample_count, COUNT(c) AS n, SUM(c) AS s,
               SUM(CAST(c AS HUGEINT) * c) AS s2 FROM cents GROUP BY city),
v AS (SELECT *, CASE WHEN n >= 2 THEN CAST(n * s2 - s * s AS DOUBLE) / (n * (n - 1)) END AS var FROM g)
SELECT city,
       CAST(ROUND(CAST(CAST(sqrt(var) / 100 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DECIMAL(28, 2)) AS pm25_stddev,
       CASE WHEN n > 0 THEN {_hundredths_to_decimal(_half_away("s", "n"))} END AS avg_pm25,
       CAST(sample_count AS BIGINT) AS sample_count,
       CAST(RANK() OVER (ORDER BY var DESC NULLS LAST) AS BIGINT) AS variability_rank
FROM v
ORDER BY variability_rank, pm25_stddev DESC NULLS FIRST, city NULLS LAST
"""


def _with_bronze(select: str) -> str:
    return BRONZE_CTES + select


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL over views named as the landed tables."""
    final = {
        "bronze_locations": "SELECT * FROM bronze_locations",
        "bronze_sensors": "SELECT * FROM bronze_sensors",
        "bronze_measurements": "SELECT * FROM bronze_measurements",
        "stage_locations": "SELECT * FROM bronze_locations",
        "stage_sensors": "SELECT * FROM bronze_sensors",
        "stage_measurements": "SELECT * FROM bronze_measurements",
        "flatten_locations": "SELECT * FROM flat_loc",
        "scan_location_pages": (
            "SELECT country_id, id_from, id_to, run_id, page, CAST(position AS INTEGER) AS position,"
            " r.id AS location_id FROM loc_rec"
        ),
        "explode_location_sensors": (
            "SELECT location_id, CAST(position AS INTEGER) AS position, e.id AS sensor_id,"
            " e.name AS sensor_name FROM listing"
        ),
        "latest_addresses": "SELECT latitude, longitude, looked_up_at, city, state FROM addresses",
        "enrich_city_state": "SELECT location_id, latitude, longitude, city, state FROM enriched",
        "distinct_geocode_keys": (
            "SELECT DISTINCT lat5 AS latitude, lon5 AS longitude FROM keyed_loc k WHERE lat5 IS NOT NULL"
            " AND NOT EXISTS (SELECT 1 FROM addresses a WHERE a.latitude = k.lat5 AND a.longitude = k.lon5)"
        ),
        "geocode_stats": (
            "SELECT CAST(COUNT(*) AS BIGINT) AS total_rows,"
            " CAST(COUNT(DISTINCT (lat5, lon5)) FILTER (WHERE lat5 IS NOT NULL) AS BIGINT) AS api_calls,"
            " CAST(COUNT(lat5) - COUNT(DISTINCT (lat5, lon5)) FILTER (WHERE lat5 IS NOT NULL) AS BIGINT)"
            " AS cache_hits FROM keyed_loc"
        ),
        "scan_measurement_pages": (
            "SELECT location_id, sensor_id, run_id, datetime_from, datetime_to, page,"
            " CAST(position AS INTEGER) AS position, r.period.datetimeFrom.utc AS period_datetime_from,"
            " r.parameter.name AS parameter_name, r.value AS value FROM mrec_in"
        ),
        "flatten_measurements": "SELECT * FROM flat_m",
        "filter_parameter": (
            "SELECT sensor_id, run_id, period_datetime_from, value FROM flat_m WHERE parameter_name = 'pm25'"
        ),
        "union_batches": "SELECT location_id, sensor_id, run_id, period_datetime_from, value FROM m_rows",
        "check_primary_key": (
            "SELECT sensor_id, period_datetime_from, CAST(COUNT(*) AS BIGINT) AS row_count FROM m_rows"
            " GROUP BY sensor_id, period_datetime_from"
            " HAVING COUNT(*) > 1 OR sensor_id IS NULL OR period_datetime_from IS NULL"
        ),
        "unlisted_sensor_readings": (
            "SELECT location_id, sensor_id, CAST(COUNT(*) AS BIGINT) AS reading_count FROM mrec_in m"
            " WHERE r.parameter.name = 'pm25' AND NOT EXISTS (SELECT 1 FROM pairs p"
            " WHERE p.location_id = m.location_id AND p.sensor_id = m.sensor_id)"
            " GROUP BY location_id, sensor_id"
        ),
        "join_measurement_sensor": (
            "SELECT m.sensor_id, m.period_datetime_from, m.location_id, m.value FROM bronze_measurements m"
            " SEMI JOIN bronze_sensors s ON s.location_id = m.location_id AND s.sensor_id = m.sensor_id"
        ),
        "join_measurement_location": (
            "SELECT m.sensor_id, m.period_datetime_from, m.location_id, m.value, l.city, l.state"
            " FROM bronze_measurements m"
            " SEMI JOIN bronze_sensors s ON s.location_id = m.location_id AND s.sensor_id = m.sensor_id"
            " JOIN bronze_locations l ON l.location_id = m.location_id"
        ),
        "agg_mean_count": (
            "SELECT l.city, AVG(m.value) AS avg_value, CAST(COUNT(*) AS BIGINT) AS sample_count"
            " FROM bronze_measurements m"
            " SEMI JOIN bronze_sensors s ON s.location_id = m.location_id AND s.sensor_id = m.sensor_id"
            " JOIN bronze_locations l ON l.location_id = m.location_id GROUP BY l.city"
        ),
        "agg_stddev": (
            "SELECT l.city, STDDEV_SAMP(m.value) AS stddev_value, CAST(COUNT(m.value) AS BIGINT) AS value_count"
            " FROM bronze_measurements m"
            " SEMI JOIN bronze_sensors s ON s.location_id = m.location_id AND s.sensor_id = m.sensor_id"
            " JOIN bronze_locations l ON l.location_id = m.location_id GROUP BY l.city"
        ),
        "rank_desc_nulls_first": (
            "SELECT sensor_id, latest_value, CAST(RANK() OVER (ORDER BY latest_value DESC NULLS FIRST) AS BIGINT)"
            " AS value_rank FROM bronze_sensors"
        ),
        "rank_desc_nulls_last": (
            "SELECT sensor_id, summary_sd, CAST(RANK() OVER (ORDER BY summary_sd DESC NULLS LAST) AS BIGINT)"
            " AS sd_rank FROM bronze_sensors"
        ),
        "measurement_requests": (
            "SELECT location_id, sensor_id, '2024-01-01T00:00:00Z' AS datetime_from,"
            " '2024-07-01T00:00:00Z' AS datetime_to, CAST(1000 AS INTEGER) AS page_size FROM pairs"
        ),
        "city_pollution_rank": _rounded_mean_report(["city"], "city"),
        "state_pm25_avg_rank": _rounded_mean_report(["state"], "state"),
        "city_state_pollution_rank": _rounded_mean_report(["city", "state"], "city"),
        "city_pm25_variability_rank": VARIABILITY,
        "city_pm25_aqi_category": _aqi_report("city"),
        "state_pm25_aqi_category": _aqi_report("state"),
    }
    out = {name: _with_bronze(sql if sql.lstrip().startswith(",") else "\n" + sql) for name, sql in final.items()}
    out.update(STANDALONE)
    out.update(_composed(out))
    return out


AQI_BANDS = """CASE WHEN avg_pm25 <= 9.0 THEN {0} WHEN avg_pm25 <= 35.4 THEN {1} WHEN avg_pm25 <= 55.4 THEN {2}
    WHEN avg_pm25 <= 125.4 THEN {3} WHEN avg_pm25 <= 225.4 THEN {4} ELSE {5} END"""
_PAGE_COLUMNS = "location_id, sensor_id, run_id, datetime_from, datetime_to, page_size, page, fetched_at, results"
ALL_PAGES = f"(SELECT {_PAGE_COLUMNS} FROM measurement_pages UNION ALL SELECT {_PAGE_COLUMNS} FROM monthly_pages)"

FILLED_PLACES = """
, placed AS (SELECT * FROM enriched WHERE NOT isnan(latitude) AND NOT isnan(longitude)),
near AS (
    SELECT m.latitude, m.longitude, s.location_id AS source, s.city, s.state,
           2 * 6371 * asin(least(1, sqrt(pow(sin(radians(s.latitude - m.latitude) / 2), 2)
               + cos(radians(m.latitude)) * cos(radians(s.latitude))
               * pow(sin(radians(s.longitude - m.longitude) / 2), 2)))) AS km
    FROM (SELECT DISTINCT latitude, longitude FROM placed WHERE city IS NULL) m, placed s
    WHERE s.city IS NOT NULL
),
nearest AS (
    SELECT * FROM near WHERE km <= 25
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY km, source) = 1
)
SELECT l.location_id, coalesce(l.city, n.city) AS city, CASE WHEN n.source IS NULL THEN l.state ELSE n.state END AS state,
       n.source AS source_location_id, n.km AS distance_km
FROM enriched l LEFT JOIN nearest n ON l.city IS NULL AND n.latitude = l.latitude AND n.longitude = l.longitude
"""

LOAD_AUDIT = f"""
, landed AS (
    SELECT *, row_number() OVER (PARTITION BY datetime_from, datetime_to, fetched_at, page, sensor_id) AS copy,
           MIN(CASE WHEN coalesce(len(results), 0) = 0 THEN page END)
               OVER (PARTITION BY sensor_id, datetime_from, datetime_to, run_id) AS first_empty
    FROM {ALL_PAGES}
),
elements AS (SELECT * EXCLUDE (results), unnest(results) AS r FROM landed WHERE len(results) > 0),
judged AS (
    SELECT run_id, sensor_id, r.period.datetimeFrom.utc AS start, CASE
        WHEN copy > 1 THEN 'page copy'
        WHEN page >= first_empty THEN 'after end'
        WHEN r.period.datetimeFrom.utc IS NULL
             OR CAST(r.period.datetimeFrom.utc AS TIMESTAMPTZ) < CAST(datetime_from AS TIMESTAMPTZ)
             OR CAST(r.period.datetimeFrom.utc AS TIMESTAMPTZ) >= CAST(datetime_to AS TIMESTAMPTZ) THEN 'out of range'
        WHEN r.parameter.name IS DISTINCT FROM 'pm25' THEN 'other parameter'
        WHEN NOT EXISTS (SELECT 1 FROM pairs p WHERE p.location_id = e.location_id AND p.sensor_id = e.sensor_id)
             THEN 'unlisted sensor' END AS dropped
    FROM elements e
),
latest AS (SELECT sensor_id, start, max(run_id) AS last_run FROM judged WHERE dropped IS NULL GROUP BY ALL)
SELECT run_id, coalesce(dropped, CASE WHEN run_id < last_run THEN 'replaced' ELSE 'loaded' END) AS outcome,
       CAST(COUNT(*) AS BIGINT) AS reading_count
FROM judged LEFT JOIN latest USING (sensor_id, start) GROUP BY ALL
"""

CITY_DAYS = f"""
, days AS (
    SELECT l.city, CAST(CAST(m.period_datetime_from AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS day,
           COUNT(*) AS reading_count, COUNT(value) AS n,
           SUM(CAST(ROUND(CAST(CAST(value AS VARCHAR) AS DECIMAL(38, 18)) * 1000, 0) AS BIGINT)) AS t
    FROM bronze_measurements m JOIN bronze_locations l ON l.location_id = m.location_id GROUP BY ALL
),
means AS (
    SELECT *, CASE WHEN n > 0 THEN {_hundredths_to_decimal(_half_away("t", "(10 * n)"))} END AS avg_pm25 FROM days
)
SELECT city, day, reading_count, avg_pm25, {AQI_BANDS.format("'Good'", "'Moderate'", "'Unhealthy for Sensitive Groups'",
    "'Unhealthy'", "'Very Unhealthy'", "'Hazardous'")} AS aqi_category,
    CAST({AQI_BANDS.format(1, 2, 3, 4, 5, 6)} AS INTEGER) AS aqi_category_order
FROM means
"""

SENSOR_COVERAGE = """
SELECT s.location_id, s.sensor_id, CAST(184 AS BIGINT) AS expected_readings,
       CAST(COUNT(m.value) AS BIGINT) AS delivered_readings, COUNT(m.value) / 184 AS coverage
FROM bronze_sensors s LEFT JOIN bronze_measurements m
    ON m.location_id = s.location_id AND m.sensor_id = s.sensor_id
    AND CAST(m.period_datetime_to AS TIMESTAMPTZ) > TIMESTAMPTZ '2024-07-01 00:00:00+00'
    AND CAST(m.period_datetime_to AS TIMESTAMPTZ) <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
WHERE s.parameter_name = 'pm25'
GROUP BY s.location_id, s.sensor_id
"""

# A streak is named by how many streak starts come before or at its readings.
STUCK_VALUES = """
, timed AS (
    SELECT *, CAST(period_datetime_from AS TIMESTAMPTZ) AS t0, CAST(period_datetime_to AS TIMESTAMPTZ) AS t1
    FROM bronze_measurements
),
marked AS (
    SELECT *, CASE WHEN value = lag(value) OVER w AND t0 = lag(t1) OVER w THEN 0 ELSE 1 END AS begins
    FROM timed WINDOW w AS (PARTITION BY sensor_id ORDER BY t0)
),
numbered AS (SELECT *, SUM(begins) OVER (PARTITION BY sensor_id ORDER BY t0) AS streak FROM marked),
streaks AS (
    SELECT sensor_id, streak, arg_min(period_datetime_from, t0) AS streak_from, COUNT(*) AS streak_days
    FROM numbered WHERE value IS NOT NULL GROUP BY sensor_id, streak HAVING COUNT(*) >= 3
)
SELECT n.sensor_id, n.period_datetime_from, n.location_id, n.value, s.streak_from,
       CAST(s.streak_days AS BIGINT) AS streak_days
FROM numbered n JOIN streaks s ON s.sensor_id = n.sensor_id AND s.streak = n.streak
"""

# Every reading meets all its peers here; values are whole thousandths, medians are doubled.
SENSOR_BIAS = f"""
, daily AS (
    SELECT m.sensor_id, m.location_id, l.city, l.state,
           CAST(CAST(m.period_datetime_from AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS day,
           CAST(ROUND(CAST(CAST(m.value AS VARCHAR) AS DECIMAL(38, 18)) * 1000, 0) AS BIGINT) AS t
    FROM bronze_measurements m
    SEMI JOIN bronze_sensors s ON s.location_id = m.location_id AND s.sensor_id = m.sensor_id
    JOIN bronze_locations l ON l.location_id = m.location_id
    WHERE m.value IS NOT NULL AND l.city IS NOT NULL AND l.state IS NOT NULL
      AND CAST(m.period_datetime_to AS TIMESTAMPTZ) >= TIMESTAMPTZ '2024-07-01 00:00:00+00'
),
peers AS (
    SELECT a.location_id, a.sensor_id, a.day, a.t, list_sort(list(b.t)) AS p
    FROM daily a JOIN daily b
        ON b.city = a.city AND b.state = a.state AND b.day = a.day AND b.sensor_id <> a.sensor_id
    GROUP BY a.location_id, a.sensor_id, a.day, a.t
),
differences AS (
    SELECT location_id, sensor_id, list_sort(list(2 * t - p[(len(p) + 1) // 2] - p[(len(p) + 2) // 2])) AS d
    FROM peers GROUP BY location_id, sensor_id
),
middles AS (
    SELECT location_id, sensor_id, len(d) AS n, d[(len(d) + 1) // 2] + d[(len(d) + 2) // 2] AS s FROM differences
)
SELECT location_id, sensor_id, CAST(n AS BIGINT) AS compared_readings,
       {_hundredths_to_decimal(_half_away("s", "40"))} AS median_difference
FROM middles
"""

# Run ids of the test tables: first run, retry run a week later, second range.
FIRST_RUN, RETRY_RUN, LAST_RUN = 20240701, 20240708, 20250101


def _chain(*parts: str) -> str:
    return "".join(parts).rstrip().rstrip(",") + "\n"


def _slices(*runs: int) -> str:
    return _chain(LOCATION_CTES, *[measurement_ctes(f"_{i}", r) for i, r in enumerate(runs)])


def _count(name: str, statement: str, label: str = "report_name") -> str:
    return f"SELECT '{name}' AS {label}, CAST(COUNT(*) AS BIGINT) AS row_count FROM ({statement})"


def _composed(base: dict[str, str]) -> dict[str, str]:
    """Statements built from other statements: counts, positions and run slices."""
    reports = ["city_pollution_rank", "state_pm25_avg_rank", "city_pm25_variability_rank",
               "city_pm25_aqi_category", "state_pm25_aqi_category"]
    report_counts = " UNION ALL ".join(_count(n, base[n]) for n in reports)
    table_counts = " UNION ALL ".join(
        _count(t, f"{BRONZE_CTES.rstrip().rstrip(',')} SELECT * FROM bronze_{t}", "table_name")
        for t in ("locations", "sensors", "measurements")
    )
    layered = " UNION ALL ".join(
        [f"SELECT '{layer}' AS layer, table_name, row_count FROM ({table_counts})" for layer in ("bronze", "gold")]
        + [f"SELECT 'gold' AS layer, report_name AS table_name, row_count FROM ({report_counts})"]
    )
    stamps = " UNION ALL ".join(
        f"SELECT '{n}' AS report_name, MIN(updated_at) AS updated_at, CAST(COUNT(*) AS BIGINT) AS row_count"
        f" FROM ({base[n]})"
        for n in ("city_pm25_aqi_category", "state_pm25_aqi_category")
    )
    key = "b.sensor_id = a.sensor_id AND b.period_datetime_from = a.period_datetime_from"
    upsert = _slices(FIRST_RUN, RETRY_RUN) + (
        f"SELECT * FROM bronze_measurements_0 a WHERE NOT EXISTS (SELECT 1 FROM bronze_measurements_1 b WHERE {key})"
        " UNION ALL SELECT * FROM bronze_measurements_1"
    )
    bronze = BRONZE_CTES.rstrip().rstrip(",") + "\n"
    first_values = bronze + (
        "SELECT DISTINCT value, CAST(ROUND(CAST(CAST(value AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DECIMAL(28, 2))"
        " AS value_2dp FROM bronze_measurements WHERE value IS NOT NULL"
    )
    bands = """CASE WHEN value_2dp <= 9.0 THEN {0} WHEN value_2dp <= 35.4 THEN {1}
            WHEN value_2dp <= 55.4 THEN {2} WHEN value_2dp <= 125.4 THEN {3}
            WHEN value_2dp <= 225.4 THEN {4} ELSE {5} END"""
    labels = bands.format("'Good'", "'Moderate'", "'Unhealthy for Sensitive Groups'", "'Unhealthy'",
                          "'Very Unhealthy'", "'Hazardous'")
    earlier = base["city_pollution_rank"].replace("2024-07-01 00:00:00+00", "2024-01-01 00:00:00+00")
    for table in ("location_pages", "sensor_pages", "measurement_pages"):
        earlier = earlier.replace(f"FROM {table}", f"FROM (SELECT * FROM {table} WHERE run_id <= {FIRST_RUN})")
    history = " UNION ALL ".join(
        f"SELECT CAST({run} AS BIGINT) AS run_id, * FROM ("
        + base["city_pollution_rank"]
        .replace("2024-07-01 00:00:00+00", f"{cutoff} 00:00:00+00")
        .replace("FROM measurement_pages", f"FROM (SELECT * FROM {ALL_PAGES} WHERE run_id <= {run})")
        + ")"
        for run, cutoff in ((20250201, "2024-08-01"), (20250301, "2024-09-01"), (20250401, "2024-10-01"))
    )
    return {
        "incremental_refresh": history,
        "stream_city_daily_aqi": _chain(LOCATION_CTES, measurement_ctes(pages="monthly_pages")) + CITY_DAYS,
        "fill_missing_places": _chain(LOCATION_CTES) + FILLED_PLACES,
        "measurement_load_audit": _chain(LOCATION_CTES) + LOAD_AUDIT,
        "sensor_coverage_report": bronze + SENSOR_COVERAGE,
        "stuck_value_readings": _chain(LOCATION_CTES, measurement_ctes(pages=ALL_PAGES)) + STUCK_VALUES,
        "sensor_city_bias": bronze + SENSOR_BIAS,
        "report_deltas": (
            "SELECT coalesce(e.city, l.city) AS city, e.avg_pm25 AS earlier_avg_pm25, l.avg_pm25 AS later_avg_pm25,"
            " CAST(l.avg_pm25 - e.avg_pm25 AS DECIMAL(28, 2)) AS avg_change, e.pollution_rank AS earlier_rank,"
            " l.pollution_rank AS later_rank, l.pollution_rank - e.pollution_rank AS rank_change"
            f" FROM ({earlier}) e FULL JOIN ({base['city_pollution_rank']}) l ON e.city IS NOT DISTINCT FROM l.city"
        ),
        "scan_sql": report_counts,
        "gold_reports": report_counts,
        "gold_staging": table_counts,
        "full_refresh": layered,
        "stamp_updated_at": stamps,
        "materialize_query": base["city_pollution_rank"],
        "sort_report": (
            "SELECT CAST(ROW_NUMBER() OVER (ORDER BY pollution_rank, avg_pm25 DESC NULLS FIRST, city NULLS LAST)"
            f" AS INTEGER) AS position, city, avg_pm25, sample_count, pollution_rank FROM ({base['city_pollution_rank']})"
        ),
        "write_upsert": upsert,
        "load_by_method": upsert,
        "write_overwrite": _slices(RETRY_RUN) + "SELECT * FROM bronze_measurements_0",
        "write_append": _slices(FIRST_RUN, LAST_RUN)
        + "SELECT * FROM bronze_measurements_0 UNION ALL SELECT * FROM bronze_measurements_1",
        "create_table_like": bronze + "SELECT * FROM bronze_measurements WHERE false",
        "preview_dry_run": bronze + "SELECT * FROM bronze_measurements ORDER BY sensor_id, period_datetime_from LIMIT 5",
        "stream_measurement_pages": bronze + "SELECT * FROM bronze_measurements",
        "round_decimal": first_values,
        "aqi_category": (
            f"SELECT value_2dp, {labels} AS aqi_category, CAST({bands.format(1, 2, 3, 4, 5, 6)} AS INTEGER)"
            f" AS aqi_category_order FROM (SELECT DISTINCT value_2dp FROM ({first_values})"
            " UNION SELECT CAST(NULL AS DECIMAL(28, 2)))"
        ),
        "round_coordinates": bronze + (
            "SELECT DISTINCT latitude, longitude, lat5, lon5 FROM keyed_loc"
        ),
        "parse_sensor_list": bronze + "SELECT location_id, ents AS sensors FROM listing_lists",
        "filter_trailing_months": bronze + (
            "SELECT sensor_id, period_datetime_from, period_datetime_to FROM bronze_measurements"
            " WHERE CAST(period_datetime_to AS TIMESTAMPTZ) >= TIMESTAMPTZ '2024-07-01 00:00:00+00'"
        ),
        "lookup_sensor_details": bronze + (
            ", detail AS (SELECT sensor_id, run_id, fetched_at, unnest(results) AS r"
            " FROM (SELECT DISTINCT ON (fetched_at, page, sensor_id) * FROM sensor_pages) WHERE len(results) > 0)"
            " SELECT l.location_id, d.sensor_id, d.run_id, d.fetched_at, d.r.id AS record_id, d.r.name AS name,"
            " d.r.parameter.name AS parameter_name FROM listing l JOIN detail d ON d.sensor_id = l.e.id"
        ).replace("\n, detail", " detail", 1).replace(bronze + " detail", bronze.rstrip() + ",\ndetail"),
        "clean_sensor_list": (
            "SELECT raw_sensors, " + clean_sensors_sql("raw_sensors") + " AS sensors FROM"
            " (SELECT DISTINCT r.sensors AS raw_sensors FROM (SELECT unnest(results) AS r FROM location_pages))"
        ),
    }


# Statements that need none of the bronze chain.
STANDALONE = {
    "address_city_state": """
SELECT latitude, longitude, looked_up_at,
       coalesce(nullif(address.city, ''), nullif(address.town, ''), nullif(address.village, ''),
                nullif(address.municipality, ''), address.county) AS city,
       address.state AS state
FROM geocode_lookups WHERE address IS NOT NULL
""",
    "scan_table": "SELECT latitude, longitude, looked_up_at, status, address FROM geocode_lookups",
    "timestamp_window": """
SELECT run_id,
       strftime(make_timestamp(run_id // 10000, (run_id // 100) % 100, run_id % 100, 0, 0, 0)
                - INTERVAL 6 MONTH, '%Y-%m-%dT%H:%M:%SZ') AS datetime_from,
       strftime(make_timestamp(run_id // 10000, (run_id // 100) % 100, run_id % 100, 0, 0, 0),
                '%Y-%m-%dT%H:%M:%SZ') AS datetime_to,
       timezone('UTC', make_timestamp(run_id // 10000, (run_id // 100) % 100, run_id % 100, 0, 0, 0)
                - INTERVAL 6 MONTH) AS cutoff
FROM (SELECT DISTINCT run_id FROM measurement_pages)
""",
    "paging_frontier": """
WITH pg AS (
    SELECT DISTINCT sensor_id, datetime_from, datetime_to, run_id, page,
           coalesce(len(results), 0) = 0 AS empty
    FROM measurement_pages
),
req AS (
    SELECT sensor_id, datetime_from, datetime_to, run_id,
           MIN(page) FILTER (WHERE empty) AS empty_page,
           list_sort(list_distinct(list(page) FILTER (WHERE page > 0))) AS pages
    FROM pg GROUP BY sensor_id, datetime_from, datetime_to, run_id
),
gaps AS (
    SELECT *, coalesce(list_filter(list_transform(pages, lambda p, i: CASE WHEN p <> i THEN i END),
                                   lambda x: x IS NOT NULL)[1], len(pages) + 1) AS first_missing
    FROM req
)
SELECT sensor_id, datetime_from, datetime_to, run_id, CAST(empty_page AS INTEGER) AS empty_page,
       (empty_page IS NOT NULL AND first_missing >= empty_page) AS complete,
       CAST(CASE WHEN NOT (empty_page IS NOT NULL AND first_missing >= empty_page) THEN first_missing END
            AS INTEGER) AS next_page,
       CAST(len(list_filter(pages, lambda p: empty_page IS NULL OR p < empty_page)) AS INTEGER) AS pages_used
FROM gaps
""",
    "flatten_sensors": """
SELECT r.id AS sensor_id, r.name AS name, r.parameter.id AS parameter_id,
       r.parameter.name AS parameter_name, r.parameter.units AS units,
       r.parameter.displayName AS parameter_display_name,
       r.datetimeFirst.utc AS first_updated_utc, r.datetimeLast.utc AS last_updated_utc,
       r.coverage.expectedCount AS coverage_expected_count,
       r.coverage.observedCount AS coverage_observed_count,
       r.coverage.percentComplete AS coverage_percent_complete,
       r.coverage.percentCoverage AS coverage_percent_coverage,
       r.coverage.datetimeFrom.utc AS coverage_from_utc, r.coverage.datetimeTo.utc AS coverage_to_utc,
       r.latest.datetime.utc AS latest_datetime_utc, r.latest.value AS latest_value,
       r.latest.coordinates.latitude AS latest_lat, r.latest.coordinates.longitude AS latest_lon,
       r.summary.min AS summary_min, r.summary.max AS summary_max,
       r.summary.avg AS summary_avg, r.summary.sd AS summary_sd, run_id
FROM (SELECT run_id, unnest(results) AS r
      FROM (SELECT DISTINCT ON (fetched_at, page, sensor_id) * FROM sensor_pages) WHERE len(results) > 0)
""",
}

"""DuckDB SQL stating what each job returns, over views named like the
landed tables.  The test suite runs these over the same Parquet files and
compares them with the Spark jobs.  Brute force is fine here: these are
statements of the result, not execution plans.
"""

from __future__ import annotations

# Distance on the sphere of radius 6371.0088 km between (a_lat, a_lon) and
# (b_lat, b_lon) in degrees; a template filled per use.
_HAVERSINE = (
    "2 * 6371.0088 * asin(sqrt(least(1, pow(sin(radians({b_lat} - {a_lat}) / 2), 2)"
    " + cos(radians({a_lat})) * cos(radians({b_lat}))"
    " * pow(sin(radians({b_lon} - {a_lon}) / 2), 2))))"
)


def isnan_sql(x: str) -> str:
    """NaN test that also catches NaN bit patterns DuckDB's isnan misses."""
    return f"(lower(CAST({x} AS VARCHAR)) LIKE '%nan%')"


def haversine_sql(a_lat: str, a_lon: str, b_lat: str, b_lon: str) -> str:
    return _HAVERSINE.format(a_lat=a_lat, a_lon=a_lon, b_lat=b_lat, b_lon=b_lon)


STATIONS_SQL = """
SELECT station_id, name, CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude
FROM station_file
"""

RADIUS_PAIRS_SQL = f"""
WITH st AS ({STATIONS_SQL})
SELECT a.station_id AS src, b.station_id AS dst,
       {haversine_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS km
FROM st a JOIN st b ON a.station_id < b.station_id
 AND b.latitude BETWEEN a.latitude - 0.06 AND a.latitude + 0.06
WHERE {haversine_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} <= 6
"""

# Stations with doubles, stored decimals and the cluster label.
_CLUSTERED = f"""
st AS (
  SELECT station_id, name, latitude AS lat_dec, longitude AS lon_dec,
         CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude, geography
  FROM station_file
), located AS (
  SELECT * FROM st WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), pairs AS (
  SELECT a.station_id AS src, b.station_id AS dst
  FROM located a JOIN located b ON b.latitude BETWEEN a.latitude - 0.06 AND a.latitude + 0.06
  WHERE {haversine_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} <= 6
), reach(src, dst) AS (
  SELECT src, dst FROM pairs
  UNION
  SELECT r.src, p.dst FROM reach r JOIN pairs p ON p.src = r.dst
), comp AS (
  SELECT src AS station_id, min(dst) AS component FROM reach GROUP BY src
), labels AS (
  SELECT station_id, CAST(dense_rank() OVER (ORDER BY component) - 1 AS BIGINT) AS cluster FROM comp
), clustered AS (
  SELECT st.*, labels.cluster FROM st LEFT JOIN labels USING (station_id)
), reps AS (
  SELECT cluster, arg_min(station_id, station_id) AS station_id
  FROM clustered WHERE cluster IS NOT NULL GROUP BY cluster
), rep_rows AS (
  SELECT c.* FROM clustered c JOIN reps r USING (cluster, station_id)
)"""

CLUSTER_STATIONS_SQL = f"WITH RECURSIVE {_CLUSTERED} SELECT station_id, cluster FROM clustered"

CLUSTER_REPRESENTATIVES_SQL = f"""WITH RECURSIVE {_CLUSTERED}
SELECT cluster, station_id, name, latitude, longitude FROM rep_rows"""

CLUSTER_CENTROIDS_SQL = f"""WITH RECURSIVE {_CLUSTERED}
SELECT cluster, avg(latitude) AS clusterLatitude, avg(longitude) AS clusterLongitude
FROM clustered WHERE cluster IS NOT NULL GROUP BY cluster"""

SORT_BY_CLUSTER_SQL = f"""WITH RECURSIVE {_CLUSTERED}
SELECT station_id, cluster,
       CAST(row_number() OVER (ORDER BY cluster ASC NULLS LAST, station_id) - 1 AS BIGINT) AS position
FROM clustered"""

CLUSTER_SIZES_SQL = f"""WITH RECURSIVE {_CLUSTERED}
SELECT c.cluster, count(*) AS stations,
       max({haversine_sql('r.latitude', 'r.longitude', 'c.latitude', 'c.longitude')}) AS span_km
FROM clustered c JOIN rep_rows r USING (cluster) GROUP BY c.cluster"""

WEATHER_REQUESTS_SQL = f"""WITH RECURSIVE {_CLUSTERED}
SELECT cluster,
       'https://api.weather.example/v1/forecast?latitude=' || CAST(lat_dec AS VARCHAR)
       || '&longitude=' || CAST(lon_dec AS VARCHAR)
       || '&hourly=temperature_2m&models=jma_seamless'
       || '&current=temperature_2m,is_day,precipitation,wind_speed_10m,wind_direction_10m' AS url
FROM rep_rows"""


def _measure(path: str) -> str:
    t = f"json_type(body, '{path}')"
    return (
        f"CASE WHEN json_valid(body) THEN CASE"
        f" WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '{path}') AS DOUBLE)"
        f" WHEN {t} = 'VARCHAR' AND json_extract_string(body, '{path}') = 'NaN' THEN CAST('NaN' AS DOUBLE)"
        f" END END"
    )


_MEASURES = ["temperature_2m", "is_day", "precipitation", "wind_speed_10m", "wind_direction_10m"]
_MEASURE_COLS = ", ".join(f"{_measure('$.current.' + m)} AS {m}" for m in _MEASURES)
_OBJECT_BODY = "(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)"

# Latest successful object response per requested position (no cutoff).
_LATEST_READINGS = f"""
ok AS (
  SELECT req_latitude, req_longitude, response_id, timezone('UTC', fetched_at) AS fetched_at, {_MEASURE_COLS}
  FROM weather_responses WHERE status = 200 AND {_OBJECT_BODY}
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY req_latitude, req_longitude
                                 ORDER BY fetched_at DESC, response_id DESC) AS rn FROM ok) WHERE rn = 1
), readings AS (
  SELECT r.cluster, l.temperature_2m, l.is_day, l.precipitation, l.wind_speed_10m, l.wind_direction_10m,
         date_trunc('millisecond', l.fetched_at) AS timestamp
  FROM rep_rows r LEFT JOIN latest l ON l.req_latitude = r.lat_dec AND l.req_longitude = r.lon_dec
), raw AS (
  SELECT c.station_id, c.name, c.latitude, c.longitude, c.cluster,
         rd.temperature_2m, rd.is_day, rd.precipitation, rd.wind_speed_10m, rd.wind_direction_10m, rd.timestamp
  FROM clustered c LEFT JOIN readings rd USING (cluster)
), silver AS (
  SELECT raw.*, ce.clusterLatitude, ce.clusterLongitude FROM raw LEFT JOIN (
    SELECT cluster, avg(latitude) AS clusterLatitude, avg(longitude) AS clusterLongitude
    FROM clustered WHERE cluster IS NOT NULL GROUP BY cluster) ce USING (cluster)
)"""

PROJECT_READINGS_SQL = f"WITH RECURSIVE {_CLUSTERED}, {_LATEST_READINGS} SELECT * FROM readings"
WEATHER_RAW_SQL = f"WITH RECURSIVE {_CLUSTERED}, {_LATEST_READINGS} SELECT * FROM raw"
WEATHER_SILVER_SQL = f"WITH RECURSIVE {_CLUSTERED}, {_LATEST_READINGS} SELECT * FROM silver"
_NOT_MISSING = " AND ".join(
    f"{c} IS NOT NULL" for c in ["station_id", "name", "latitude", "longitude", "cluster", "timestamp",
                                 "clusterLatitude", "clusterLongitude"]
) + " AND " + " AND ".join(f"{m} IS NOT NULL AND NOT {isnan_sql(m)}" for m in _MEASURES) + (
    " AND NOT isnan(latitude) AND NOT isnan(longitude) AND NOT isnan(clusterLatitude)"
    " AND NOT isnan(clusterLongitude)"
)
WEATHER_GOLD_SQL = f"WITH RECURSIVE {_CLUSTERED}, {_LATEST_READINGS} SELECT * FROM silver WHERE {_NOT_MISSING}"

POINT_GEOMETRY_SQL = """
SELECT station_id,
  CASE WHEN latitude IS NULL OR longitude IS NULL THEN NULL
       ELSE {'x': CAST(longitude AS DOUBLE), 'y': CAST(latitude AS DOUBLE), 'srid': 4326} END AS point
FROM station_file"""

WEB_MERCATOR_SQL = """
SELECT station_id,
  CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN 6378137 * radians(CAST(longitude AS DOUBLE)) END AS x,
  CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL
       THEN 6378137 * ln(tan(pi() / 4 + radians(CAST(latitude AS DOUBLE)) / 2)) END AS y
FROM station_file"""

WKT_POINT_SQL = """
SELECT station_id, 'POINT(' || CAST(longitude AS VARCHAR) || ' ' || CAST(latitude AS VARCHAR) || ')' AS wkt
FROM station_file"""

DECODE_READINGS_SQL = f"""
SELECT response_id, {_measure('$.latitude')} AS grid_latitude, {_measure('$.longitude')} AS grid_longitude,
       {_MEASURE_COLS}
FROM weather_responses
WHERE status = 200 AND {_OBJECT_BODY} AND json_type(body, '$.current') = 'OBJECT'"""

INGEST_TIMESTAMP_SQL = """
SELECT response_id, date_trunc('millisecond', timezone('UTC', fetched_at)) AS timestamp FROM weather_responses"""

WEATHER_LOOKUP_REJECTS_SQL = f"""
SELECT response_id, request_url, status, timezone('UTC', fetched_at) AS fetched_at,
  CASE WHEN status IS DISTINCT FROM 200 THEN 'status' ELSE 'parse' END AS reason
FROM weather_responses
WHERE status IS DISTINCT FROM 200 OR NOT {_OBJECT_BODY}
   OR json_type(body, '$.current') IS DISTINCT FROM 'OBJECT'"""

GRID_OFFSET_SQL = f"""
SELECT response_id,
  {haversine_sql('CAST(req_latitude AS DOUBLE)', 'CAST(req_longitude AS DOUBLE)',
                 "CAST(json_extract(body, '$.latitude') AS DOUBLE)", "CAST(json_extract(body, '$.longitude') AS DOUBLE)")} AS offset_km
FROM weather_responses
WHERE status = 200 AND {_OBJECT_BODY}
  AND json_type(body, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  AND json_type(body, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"""

CACHED_LOOKUP_SQL = f"""
WITH clock AS (SELECT max(landed_at) AS now FROM weather_responses),
req AS (SELECT DISTINCT latitude, longitude FROM station_file WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
fresh AS (
  SELECT req_latitude, req_longitude, arg_max(response_id, (fetched_at, response_id)) AS response_id
  FROM weather_responses, clock
  WHERE status = 200 AND {_OBJECT_BODY} AND landed_at <= now AND fetched_at <= now
    AND fetched_at > now - INTERVAL 3600 SECOND
  GROUP BY ALL)
SELECT r.latitude, r.longitude, f.response_id IS NOT NULL AS hit, f.response_id
FROM req r LEFT JOIN fresh f ON f.req_latitude = r.latitude AND f.req_longitude = r.longitude"""

# ------------------------------------------------------------------ reports

_REPORT_OBJECT = "(CASE WHEN status = 200 AND json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)"


def _leaf(path: str) -> str:
    t = f"json_type(body, '{path}')"
    return (
        f"CASE WHEN json_valid(body) THEN CASE WHEN {t} NOT IN ('OBJECT', 'ARRAY', 'NULL')"
        f" THEN json_extract_string(body, '{path}') END END"
    )


_COORD = _leaf("$.Body.Earthquake.Hypocenter.Area.Coordinate")
_N = r"[+-][0-9]+\.?[0-9]*"


def _part(i: int) -> str:
    pattern = _N * i + "(" + _N + ")"
    return f"TRY_CAST(NULLIF(regexp_extract({{c}}, '{pattern}', 1), '') AS DOUBLE)"


def _parts(c: str) -> str:
    return ", ".join(f"{_part(i).format(c=c)} AS {n}" for i, n in enumerate(["latitude", "longitude", "depth"]))


def _magnitude(c: str) -> str:
    t = f"trim({c}, ' \t\n\r')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST({t} AS DOUBLE)"
        f" WHEN {t} = 'NaN' THEN CAST('NaN' AS DOUBLE) END"
    )


def _instant(c: str) -> str:
    return f"timezone('UTC', TRY_CAST({c} AS TIMESTAMPTZ))"


_RENAMED = f"""
renamed AS (
  SELECT fetch_id, {_COORD} AS coordinate,
         {_leaf('$.Body.Earthquake.Hypocenter.Area.enName')} AS hypocenterName,
         {_leaf('$.Body.Earthquake.Magnitude')} AS magnitude,
         {_leaf('$.Body.Earthquake.OriginTime')} AS originTime
  FROM quake_reports WHERE {_REPORT_OBJECT}
)"""

REPORT_REJECTS_SQL = f"""
SELECT fetch_id, url, status, timezone('UTC', fetched_at) AS fetched_at,
  CASE WHEN status IS DISTINCT FROM 200 THEN 'status' ELSE 'parse' END AS reason
FROM quake_reports
WHERE NOT coalesce(CASE WHEN status = 200 AND json_valid(body) THEN json_type(body) = 'OBJECT' END, false)"""

RENAME_QUAKE_COLUMNS_SQL = f"WITH {_RENAMED} SELECT * FROM renamed"
REQUIRE_COORDINATE_SQL = f"WITH {_RENAMED} SELECT fetch_id, coordinate FROM renamed WHERE coordinate IS NOT NULL"
PARSE_COORDINATE_SQL = f"""WITH {_RENAMED}
SELECT coordinate, {_parts('coordinate')} FROM (SELECT DISTINCT coordinate FROM renamed WHERE coordinate IS NOT NULL)"""
CAST_MAGNITUDE_SQL = f"""WITH {_RENAMED}
SELECT magnitude AS magnitude_text, {_magnitude('magnitude')} AS magnitude
FROM (SELECT DISTINCT magnitude FROM renamed WHERE magnitude IS NOT NULL)"""
CAST_ORIGIN_TIME_SQL = f"""WITH {_RENAMED}
SELECT originTime AS origin_text, {_instant('originTime')} AS originTime
FROM (SELECT DISTINCT originTime FROM renamed WHERE originTime IS NOT NULL)"""

_SILVER = f"""
silver AS (
  SELECT {_parts('coordinate')}, hypocenterName, {_magnitude('magnitude')} AS magnitude,
         {_instant('originTime')} AS originTime
  FROM renamed WHERE coordinate IS NOT NULL
)"""

EARTHQUAKE_SILVER_SQL = f"WITH {_RENAMED}, {_SILVER} SELECT * FROM silver"
EARTHQUAKE_GOLD_SQL = (
    f"WITH {_RENAMED}, {_SILVER} SELECT * FROM silver"
    " WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND depth IS NOT NULL"
)

_FACTS = f"""
facts AS (
  SELECT fetch_id, timezone('UTC', fetched_at) AS fetched_at,
         {_leaf('$.Head.EventID')} AS event_id, {_leaf('$.Head.Serial')} AS serial,
         {_leaf('$.Head.InfoType')} AS info_type,
         {_instant(_leaf('$.Head.ReportDateTime'))} AS report_time,
         {_parts(_COORD)},
         {_magnitude(_leaf('$.Body.Earthquake.Magnitude'))} AS magnitude,
         {_instant(_leaf('$.Body.Earthquake.OriginTime'))} AS originTime
  FROM quake_reports WHERE {_REPORT_OBJECT}
)"""

EVENT_REPORT_COUNTS_SQL = f"""WITH {_FACTS}
SELECT event_id, count(*) AS reports, count(DISTINCT serial) AS serials,
       min(report_time) AS first_report, max(report_time) AS last_report,
       max(CASE WHEN NOT isnan(magnitude) THEN magnitude END) AS max_magnitude
FROM facts WHERE event_id IS NOT NULL GROUP BY event_id"""

LATEST_REPORT_PER_EVENT_SQL = f"""WITH {_FACTS}
SELECT event_id, fetch_id, serial, info_type, report_time, latitude, longitude, depth, magnitude, originTime
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY report_time DESC NULLS LAST,
                                   TRY_CAST(serial AS BIGINT) DESC NULLS LAST, fetch_id DESC) AS rn
      FROM facts WHERE event_id IS NOT NULL) WHERE rn = 1"""

REPORT_FETCH_DELAY_SQL = f"""WITH {_FACTS}
SELECT fetch_id, report_time,
       CAST(trunc((epoch_us(fetched_at) - epoch_us(report_time)) / 1000000) AS BIGINT) AS delay_seconds
FROM facts"""

QUAKES_NEAR_STATIONS_SQL = f"""WITH {_FACTS},
epi AS (SELECT DISTINCT fetch_id, latitude, longitude FROM facts
        WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND depth IS NOT NULL),
st AS ({STATIONS_SQL})
SELECT e.fetch_id, s.station_id, {haversine_sql('s.latitude', 's.longitude', 'e.latitude', 'e.longitude')} AS km
FROM epi e JOIN st s ON s.latitude IS NOT NULL AND s.longitude IS NOT NULL
WHERE {haversine_sql('s.latitude', 's.longitude', 'e.latitude', 'e.longitude')} <= 50"""

_INDEX_FILES = """
listing AS (
  SELECT index_id, CAST(u.i - 1 AS INTEGER) AS position,
         CASE WHEN json_type(u.item, '$.json') NOT IN ('OBJECT', 'ARRAY', 'NULL')
              THEN json_extract_string(u.item, '$.json') END AS file
  FROM (SELECT index_id, body FROM quake_index
        WHERE status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY') q,
       LATERAL (SELECT unnest(CAST(json(q.body) AS JSON[])) AS item,
                       generate_subscripts(CAST(json(q.body) AS JSON[]), 1) AS i) u
)"""

QUAKE_INDEX_FILES_SQL = f"WITH {_INDEX_FILES} SELECT * FROM listing"
REPORT_URLS_SQL = f"""WITH {_INDEX_FILES}
SELECT index_id, position, 'https://feed.quake.example/data/' || file AS url FROM listing"""
REPORT_LATEST_PER_FILE_SQL = f"""WITH {_INDEX_FILES},
files AS (SELECT DISTINCT file FROM listing WHERE file IS NOT NULL),
landed AS (
  SELECT * FROM (
    SELECT regexp_extract(url, '[^/]*$') AS file, fetch_id, status, timezone('UTC', fetched_at) AS fetched_at,
           row_number() OVER (PARTITION BY regexp_extract(url, '[^/]*$') ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM quake_reports) WHERE rn = 1)
SELECT f.file, l.fetch_id, l.status, l.fetched_at FROM files f LEFT JOIN landed l USING (file)"""

QUAKE_LAYERS_SQL = f"""WITH {_INDEX_FILES},
files AS (SELECT DISTINCT file FROM listing WHERE file IS NOT NULL),
{_RENAMED[1:].replace('FROM quake_reports WHERE', "FROM quake_reports WHERE regexp_extract(url, '[^/]*$') IN (SELECT file FROM files) AND")},
{_SILVER[1:]}
SELECT * FROM silver WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND depth IS NOT NULL"""

RUN_STAMP_SQL = "SELECT index_id, strftime(timezone('UTC', fetched_at), '%Y%m%d-%H%M%S') AS run_id FROM quake_index"

# ------------------------------------------------------------------ snapshots

_SNAPSHOT_COLUMNS = (
    "run_id, name, latitude, longitude, geography, cluster, temperature_2m, is_day, precipitation,"
    " wind_speed_10m, wind_direction_10m, timezone('UTC', timestamp) AS timestamp"
)
WEATHER_HISTORY_SQL = f"SELECT {_SNAPSHOT_COLUMNS} FROM weather_snapshots"

LATEST_STATION_WEATHER_SQL = """
SELECT latitude, longitude, run_id, name, cluster, temperature_2m, is_day, precipitation,
       timezone('UTC', timestamp) AS timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY latitude, longitude ORDER BY run_id DESC, name ASC) AS rn
      FROM weather_snapshots) WHERE rn = 1"""

_M = ["temperature_2m", "is_day", "precipitation", "wind_speed_10m", "wind_direction_10m"]
WEATHER_SUMMARY_BY_RUN_SQL = f"""
WITH rows AS (SELECT DISTINCT * FROM weather_snapshots)
SELECT run_id, count(DISTINCT (latitude, longitude)) AS stations, count(DISTINCT cluster) AS clusters,
  avg(CASE WHEN NOT {isnan_sql('temperature_2m')} THEN temperature_2m END) AS mean_temperature,
  avg(CASE WHEN NOT {isnan_sql('is_day')} THEN is_day END) AS day_share,
  max(CASE WHEN NOT {isnan_sql('wind_speed_10m')} THEN wind_speed_10m END) AS max_wind_speed,
  count(*) FILTER (WHERE {' OR '.join(f"{m} IS NULL OR {isnan_sql(m)}" for m in _M)}) AS missing_rows
FROM rows GROUP BY run_id"""

# ------------------------------------------------------------------ map nodes

_ELEMENTS = """
elements AS (
  SELECT r.response_id, r.requested_at, u.e
  FROM (SELECT response_id, requested_at, body FROM osm_responses
        WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
          AND json_type(body, '$.elements') = 'ARRAY') r,
       LATERAL (SELECT unnest(CAST(json_extract(r.body, '$.elements') AS JSON[])) AS e) u
), nodes AS (
  SELECT response_id, timezone('UTC', requested_at) AS requested_at,
         CAST(json_extract(e, '$.id') AS BIGINT) AS element_id,
         json_extract_string(e, '$.type') AS type,
         CASE WHEN json_extract_string(e, '$.type') = 'node' AND json_type(e, '$.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract(e, '$.lat') AS DOUBLE) END AS lat,
         CASE WHEN json_extract_string(e, '$.type') = 'node' AND json_type(e, '$.lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract(e, '$.lon') AS DOUBLE) END AS lon,
         json_extract_string(e, '$.tags.railway') AS railway,
         json_extract_string(e, '$.tags.public_transport') AS public_transport,
         json_extract_string(e, '$.tags.name') AS tag_name
  FROM elements
)"""

FILTER_STATION_TAGS_SQL = f"""WITH {_ELEMENTS}
SELECT response_id, element_id AS node_id, lat, lon, tag_name AS name FROM nodes
WHERE type = 'node' AND railway = 'station' AND public_transport = 'station'"""

NAMED_STATIONS_SQL = f"""WITH {_ELEMENTS}
SELECT response_id, element_id AS node_id, tag_name AS name, lat AS latitude, lon AS longitude FROM nodes
WHERE type = 'node' AND railway = 'station' AND public_transport = 'station' AND tag_name IS NOT NULL AND tag_name <> ''"""

_AREA_EDGES = """
area_rings AS (
  SELECT unnest(rings) AS ring FROM boundaries
  WHERE tags['admin_level'] = '2' AND tags['ISO3166-1'] = 'JP'
), edges AS (
  SELECT ring.points[i].lat AS y1, ring.points[i].lon AS x1, ring.points[i + 1].lat AS y2, ring.points[i + 1].lon AS x2
  FROM area_rings, range(1, len(ring.points)) t(i)
)"""

NODES_IN_AREA_SQL = f"""WITH {_ELEMENTS}, {_AREA_EDGES[1:]},
pos AS (SELECT DISTINCT lat, lon FROM nodes WHERE type = 'node' AND lat IS NOT NULL AND lon IS NOT NULL),
inside AS (
  SELECT p.lat, p.lon FROM pos p, edges e
  WHERE (e.y1 > p.lat) <> (e.y2 > p.lat) AND p.lon < e.x1 + (p.lat - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
  GROUP BY p.lat, p.lon HAVING count(*) % 2 = 1)
SELECT n.response_id, n.element_id AS node_id, n.lat, n.lon FROM nodes n JOIN inside USING (lat, lon)
WHERE n.type = 'node'"""

STATION_WEATHER_TREND_SQL = f"""
WITH rows AS (SELECT DISTINCT * FROM weather_snapshots)
SELECT latitude, longitude, strftime(timezone('UTC', timestamp), '%Y-%m') AS month, count(*) AS readings,
  avg(CASE WHEN NOT {isnan_sql('temperature_2m')} THEN temperature_2m END) AS mean_temperature,
  avg(CASE WHEN NOT {isnan_sql('is_day')} THEN is_day END) AS day_share
FROM rows GROUP BY ALL"""

QUAKE_SWARM_ACTIVITY_SQL = f"""WITH {_FACTS}
SELECT event_id, date_trunc('hour', report_time) AS hour, count(*) AS reports,
       max(CASE WHEN NOT isnan(magnitude) THEN magnitude END) AS max_magnitude
FROM facts WHERE event_id IS NOT NULL AND report_time IS NOT NULL GROUP BY ALL"""


# Every scheduled run's weather, each reading searched for on its own.
WEATHER_BACKFILL_SQL = f"""WITH RECURSIVE {_CLUSTERED}, bounds AS (
  SELECT min(timezone('UTC', landed_at)) AS low, max(timezone('UTC', landed_at)) AS high FROM weather_responses
), runs AS (
  SELECT run_at FROM (SELECT low, high, unnest(generate_series(date_trunc('day', low) + INTERVAL 2 HOURS,
                                                     high, INTERVAL 1 DAY)) AS run_at FROM bounds)
  WHERE run_at BETWEEN low AND high
), ok AS (
  SELECT DISTINCT req_latitude, req_longitude, response_id, timezone('UTC', fetched_at) AS fetched_at,
         timezone('UTC', landed_at) AS landed_at, {_MEASURE_COLS}
  FROM weather_responses WHERE status = 200 AND {_OBJECT_BODY}
), seen AS (
  SELECT * FROM (
    SELECT r.cluster, runs.run_at, ok.*, row_number() OVER (PARTITION BY r.cluster, runs.run_at
                                                            ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM rep_rows r JOIN ok ON ok.req_latitude = r.lat_dec AND ok.req_longitude = r.lon_dec
    JOIN runs ON greatest(ok.fetched_at, ok.landed_at) <= runs.run_at) WHERE rn = 1
)
SELECT strftime(runs.run_at, '%Y%m%d-%H%M%S') AS run_id, c.station_id, c.name, c.lat_dec, c.lon_dec, c.geography, c.cluster,
       s.temperature_2m, s.is_day, s.precipitation, s.wind_speed_10m, s.wind_direction_10m,
       date_trunc('millisecond', s.fetched_at) AS timestamp
FROM clustered c CROSS JOIN runs LEFT JOIN seen s ON s.cluster = c.cluster AND s.run_at = runs.run_at"""

QUAKE_STATION_CONDITIONS_SQL = f"""WITH {_FACTS}, events AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY report_time DESC NULLS LAST, fetch_id DESC) AS rn FROM facts
    WHERE event_id IS NOT NULL AND originTime IS NOT NULL AND depth IS NOT NULL
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180) WHERE rn = 1
), st AS (
  SELECT station_id, latitude AS lat_dec, longitude AS lon_dec,
         CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude FROM station_file
), near AS (
  SELECT e.event_id, s.station_id, e.originTime, s.lat_dec, s.lon_dec,
         {haversine_sql('s.latitude', 's.longitude', 'e.latitude', 'e.longitude')} AS km
  FROM events e JOIN st s ON {haversine_sql('s.latitude', 's.longitude', 'e.latitude', 'e.longitude')} <= 50
), ok AS (
  SELECT DISTINCT req_latitude, req_longitude, response_id, timezone('UTC', fetched_at) AS fetched_at, {_MEASURE_COLS}
  FROM weather_responses WHERE status = 200 AND {_OBJECT_BODY}
)
SELECT event_id, station_id, km, originTime, fetched_at, temperature_2m, precipitation, wind_speed_10m FROM (
  SELECT n.*, ok.*, row_number() OVER (PARTITION BY n.event_id, n.station_id
                                       ORDER BY ok.fetched_at DESC NULLS LAST, ok.response_id DESC) AS rn
  FROM near n LEFT JOIN ok ON ok.req_latitude = n.lat_dec AND ok.req_longitude = n.lon_dec AND ok.fetched_at <= n.originTime
) WHERE rn = 1"""

# Each earthquake by its latest report with a place and a time.
_EVENTS = f"""{_FACTS}, events AS (
  SELECT event_id, latitude, longitude, originTime, CASE WHEN NOT isnan(magnitude) THEN magnitude END AS magnitude FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY report_time DESC NULLS LAST, fetch_id DESC) AS rn FROM facts
    WHERE event_id IS NOT NULL AND originTime IS NOT NULL AND depth IS NOT NULL
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180) WHERE rn = 1
)"""

AFTERSHOCK_SEQUENCES_SQL = f"""WITH RECURSIVE {_EVENTS}, linked AS (
  SELECT a.event_id AS src, b.event_id AS dst FROM events a JOIN events b
  ON abs(epoch_us(a.originTime) - epoch_us(b.originTime)) <= 7 * 86400000000
  AND {haversine_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} <= 30
), reach(src, dst) AS (
  SELECT src, dst FROM linked
  UNION
  SELECT r.src, l.dst FROM reach r JOIN linked l ON l.src = r.dst
)
SELECT e.event_id, e.originTime, count(*) AS events,
       first(m.event_id ORDER BY m.magnitude DESC NULLS LAST, m.originTime, m.event_id) AS main_event_id
FROM events e JOIN reach r ON r.src = e.event_id JOIN events m ON m.event_id = r.dst GROUP BY e.event_id, e.originTime"""

REGIONAL_BULLETIN_SQL = f"""WITH {_EVENTS}, regions AS (
  SELECT area_id, tags['name'] AS name, unnest(rings) AS ring FROM boundaries WHERE tags['admin_level'] = '4'
), edges AS (
  SELECT area_id, ring.points[i].lat AS y1, ring.points[i].lon AS x1, ring.points[i + 1].lat AS y2, ring.points[i + 1].lon AS x2
  FROM regions, range(1, len(ring.points)) t(i)
), readings AS (
  SELECT CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon, CAST(timezone('UTC', timestamp) AS DATE) AS day, temperature_2m
  FROM weather_snapshots WHERE temperature_2m IS NOT NULL AND NOT {isnan_sql('temperature_2m')}
), places AS (
  SELECT DISTINCT lat, lon FROM readings UNION SELECT DISTINCT latitude, longitude FROM events
), inside AS (
  SELECT area_id, lat, lon FROM places, edges
  WHERE (y1 > lat) <> (y2 > lat) AND lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1)
  GROUP BY ALL HAVING count(*) % 2 = 1
), found AS (
  SELECT area_id, day, lat, lon, temperature_2m, NULL AS event_id, NULL AS magnitude FROM inside JOIN readings USING (lat, lon)
  UNION ALL
  SELECT area_id, CAST(originTime AS DATE), NULL, NULL, NULL, event_id, magnitude
  FROM inside JOIN events ON latitude = lat AND longitude = lon
)
SELECT area_id, day, (SELECT any_value(name) FROM regions r WHERE r.area_id = found.area_id) AS name,
       count(DISTINCT CASE WHEN lat IS NOT NULL THEN (lat, lon) END) AS stations, min(temperature_2m), max(temperature_2m),
       count(event_id) AS quakes, max(magnitude) FROM found GROUP BY area_id, day"""

_LARGEST = "max(CASE WHEN NOT " + isnan_sql("{0}") + " THEN {0} END)"
_ALL_MEASURES = ["temperature_2m", "is_day", "precipitation", "wind_speed_10m", "wind_direction_10m"]

REPAIRED_HISTORY_SQL = f"""WITH shared AS (
  SELECT run_id, cluster, {", ".join(f"{_LARGEST.format(m)} AS {m}" for m in _ALL_MEASURES)} FROM weather_snapshots GROUP BY ALL
), own AS (
  SELECT run_id, name, latitude, longitude, cluster, {", ".join(f"{_LARGEST.format(m)} AS {m}" for m in _ALL_MEASURES)},
         max(timezone('UTC', timestamp)) AS timestamp FROM weather_snapshots GROUP BY run_id, name, latitude, longitude, cluster
)
SELECT o.run_id, o.name, o.latitude, o.longitude, o.cluster, {", ".join(f"coalesce(o.{m}, s.{m})" for m in _ALL_MEASURES)}, o.timestamp
FROM own o LEFT JOIN shared s ON s.run_id = o.run_id AND s.cluster = o.cluster"""

_FINITE_TEMPERATURE = f"temperature_2m IS NOT NULL AND NOT {isnan_sql('temperature_2m')} AND abs(temperature_2m) < CAST('inf' AS DOUBLE)"

# Every calendar day looks for the measured days around it.
DAILY_TEMPERATURE_SQL = f"""WITH measured AS (
  SELECT latitude, longitude, CAST(read_at AS DATE) AS day, avg(temperature_2m) AS t FROM (
    SELECT DISTINCT latitude, longitude, timezone('UTC', timestamp) AS read_at, temperature_2m FROM weather_snapshots
    WHERE {_FINITE_TEMPERATURE} AND timestamp IS NOT NULL) GROUP BY ALL
), calendar AS (
  SELECT latitude, longitude, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM measured GROUP BY latitude, longitude
), around AS (
  SELECT c.latitude, c.longitude, c.day, max(m.day) FILTER (m.day <= c.day) AS low, min(m.day) FILTER (m.day >= c.day) AS high
  FROM calendar c JOIN measured m USING (latitude, longitude) GROUP BY ALL
)
SELECT a.latitude, a.longitude, a.day, a.low = a.high AS measured,
       CASE WHEN a.low = a.high THEN b.t ELSE b.t + (e.t - b.t) * (a.day - a.low) / (a.high - a.low) END AS temperature
FROM around a JOIN measured b ON b.latitude = a.latitude AND b.longitude = a.longitude AND b.day = a.low
JOIN measured e ON e.latitude = a.latitude AND e.longitude = a.longitude AND e.day = a.high"""

_TO_GRID_POINT = haversine_sql("p.lat", "p.lon", "(r / 10.0::DOUBLE)", "(c / 10.0::DOUBLE)")

# Distances to all grid points in a wide box around each position.
TEMPERATURE_MAP_SQL = f"""WITH readings AS (
  SELECT DISTINCT run_id, CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon, temperature_2m AS t
  FROM weather_snapshots WHERE {_FINITE_TEMPERATURE}
), near AS (
  SELECT lat, lon, r, c, {_TO_GRID_POINT} AS km
  FROM (SELECT DISTINCT lat, lon FROM readings) p,
       LATERAL (SELECT unnest(range(CAST(floor(p.lat * 10) AS BIGINT) - 6, CAST(floor(p.lat * 10) AS BIGINT) + 8)) AS r) rows,
       LATERAL (SELECT unnest(range(CAST(floor(p.lon * 10) AS BIGINT) - 15, CAST(floor(p.lon * 10) AS BIGINT) + 17)) AS c) cols
)
SELECT run_id, r, c, count(*), coalesce(avg(t) FILTER (km <= 0.001), sum(t / (km * km)) / sum(1 / (km * km)))
FROM readings JOIN near USING (lat, lon) WHERE km <= 50 GROUP BY run_id, r, c"""

"""Each job equals its DuckDB statement over the same landed tables."""

import pytest

from railcast.plans import jobs
from railcast.plans import reference_sql as R

from .conftest import as_bag, data_root, duck_views

CASES = {
    "radius_pairs": (jobs.radius_pairs, R.RADIUS_PAIRS_SQL),
    "cluster_stations": (jobs.cluster_stations, R.CLUSTER_STATIONS_SQL),
    "cluster_representatives": (jobs.cluster_representatives, R.CLUSTER_REPRESENTATIVES_SQL),
    "cluster_centroids": (jobs.cluster_centroids, R.CLUSTER_CENTROIDS_SQL),
    "sort_by_cluster": (jobs.sort_by_cluster, R.SORT_BY_CLUSTER_SQL),
    "cluster_sizes": (jobs.cluster_sizes, R.CLUSTER_SIZES_SQL),
    "weather_requests": (jobs.weather_requests, R.WEATHER_REQUESTS_SQL),
    "project_readings": (jobs.project_readings, R.PROJECT_READINGS_SQL),
    "weather_raw_table": (jobs.weather_raw_table, R.WEATHER_RAW_SQL),
    "weather_silver_table": (jobs.weather_silver_table, R.WEATHER_SILVER_SQL),
    "weather_layers": (jobs.weather_layers, R.WEATHER_GOLD_SQL),
    "point_geometry": (jobs.point_geometry, R.POINT_GEOMETRY_SQL),
    "web_mercator": (jobs.web_mercator, R.WEB_MERCATOR_SQL),
    "wkt_point": (jobs.wkt_point, R.WKT_POINT_SQL),
    "decode_readings": (jobs.decode_readings, R.DECODE_READINGS_SQL),
    "ingest_timestamp": (jobs.ingest_timestamp, R.INGEST_TIMESTAMP_SQL),
    "weather_lookup_rejects": (jobs.weather_lookup_rejects, R.WEATHER_LOOKUP_REJECTS_SQL),
    "grid_offset_km": (jobs.grid_offset_km, R.GRID_OFFSET_SQL),
    "cached_lookup": (jobs.cached_lookup, R.CACHED_LOOKUP_SQL),
    "report_rejects": (jobs.report_rejects, R.REPORT_REJECTS_SQL),
    "rename_quake_columns": (jobs.rename_quake_columns, R.RENAME_QUAKE_COLUMNS_SQL),
    "require_coordinate": (jobs.require_coordinate, R.REQUIRE_COORDINATE_SQL),
    "parse_coordinate": (jobs.parse_coordinate, R.PARSE_COORDINATE_SQL),
    "cast_magnitude": (jobs.cast_magnitude, R.CAST_MAGNITUDE_SQL),
    "cast_origin_time": (jobs.cast_origin_time, R.CAST_ORIGIN_TIME_SQL),
    "earthquake_silver_table": (jobs.earthquake_silver_table, R.EARTHQUAKE_SILVER_SQL),
    "earthquake_gold_table": (jobs.earthquake_gold_table, R.EARTHQUAKE_GOLD_SQL),
    "event_report_counts": (jobs.event_report_counts, R.EVENT_REPORT_COUNTS_SQL),
    "latest_report_per_event": (jobs.latest_report_per_event, R.LATEST_REPORT_PER_EVENT_SQL),
    "report_fetch_delay": (jobs.report_fetch_delay, R.REPORT_FETCH_DELAY_SQL),
    "quakes_near_stations": (jobs.quakes_near_stations, R.QUAKES_NEAR_STATIONS_SQL),
    "quake_index_files": (jobs.quake_index_files, R.QUAKE_INDEX_FILES_SQL),
    "report_urls": (jobs.report_urls, R.REPORT_URLS_SQL),
    "report_latest_per_file": (jobs.report_latest_per_file, R.REPORT_LATEST_PER_FILE_SQL),
    "quake_layers": (jobs.quake_layers, R.QUAKE_LAYERS_SQL),
    "run_stamp": (jobs.run_stamp, R.RUN_STAMP_SQL),
    "weather_history_table": (jobs.weather_history_table, R.WEATHER_HISTORY_SQL),
    "latest_station_weather": (jobs.latest_station_weather, R.LATEST_STATION_WEATHER_SQL),
    "weather_summary_by_run": (jobs.weather_summary_by_run, R.WEATHER_SUMMARY_BY_RUN_SQL),
    "filter_station_tags": (jobs.filter_station_tags, R.FILTER_STATION_TAGS_SQL),
    "named_stations": (jobs.named_stations, R.NAMED_STATIONS_SQL),
    "nodes_in_area": (jobs.nodes_in_area, R.NODES_IN_AREA_SQL),
    "station_weather_trend": (jobs.station_weather_trend, R.STATION_WEATHER_TREND_SQL),
    "weather_history_backfill": (jobs.weather_history_backfill, R.WEATHER_BACKFILL_SQL),
    "quake_station_conditions": (jobs.quake_station_conditions, R.QUAKE_STATION_CONDITIONS_SQL),
    "quake_swarm_activity": (jobs.quake_swarm_activity, R.QUAKE_SWARM_ACTIVITY_SQL),
    "aftershock_sequences": (jobs.aftershock_sequences, R.AFTERSHOCK_SEQUENCES_SQL),
    "regional_bulletin": (jobs.regional_bulletin, R.REGIONAL_BULLETIN_SQL),
    "repaired_weather_history": (jobs.repaired_weather_history, R.REPAIRED_HISTORY_SQL),
    "daily_station_temperature": (jobs.daily_station_temperature, R.DAILY_TEMPERATURE_SQL),
    "temperature_map": (jobs.temperature_map, R.TEMPERATURE_MAP_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    root = data_root(scale)
    got = job(spark, root)
    want = duck_views(root).execute(sql).fetchall()
    rows = got.collect()
    assert len(got.columns) == len(want[0]) if want else True
    assert as_bag(rows) == as_bag(want), name

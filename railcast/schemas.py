"""Declared schemas and fixed column lists of the landed and produced tables."""

from __future__ import annotations

from pyspark.sql import types as T

LAT_DECIMAL = T.DecimalType(9, 7)
LON_DECIMAL = T.DecimalType(10, 7)

#: The uploaded station list, as stored.
STATION_FILE = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("latitude", LAT_DECIMAL),
        T.StructField("longitude", LON_DECIMAL),
        T.StructField("geography", T.StringType()),
    ]
)

#: The stations table: coordinates as doubles equal to the stored decimals.
STATIONS = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

#: The five current-conditions variables requested from the weather provider.
MEASURES = [
    "temperature_2m",
    "is_day",
    "precipitation",
    "wind_speed_10m",
    "wind_direction_10m",
]

#: Raw weather layer: stations, cluster label and the cluster's shared reading.
WEATHER = T.StructType(
    STATIONS.fields
    + [T.StructField("cluster", T.LongType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
    + [T.StructField("timestamp", T.TimestampType())]
)

#: Silver and gold weather layers add the cluster centroid.
WEATHER_SILVER = T.StructType(
    WEATHER.fields
    + [
        T.StructField("clusterLatitude", T.DoubleType()),
        T.StructField("clusterLongitude", T.DoubleType()),
    ]
)

#: One weather snapshot file row (one row per station per run).
WEATHER_SNAPSHOT = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("latitude", LAT_DECIMAL),
        T.StructField("longitude", LON_DECIMAL),
        T.StructField("geography", T.StringType()),
        T.StructField("cluster", T.LongType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
    + [T.StructField("timestamp", T.TimestampType())]
)

#: Typed hypocentre layers (silver and gold).
EARTHQUAKE_SILVER = T.StructType(
    [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("depth", T.DoubleType()),
        T.StructField("hypocenterName", T.StringType()),
        T.StructField("magnitude", T.DoubleType()),
        T.StructField("originTime", T.TimestampType()),
    ]
)

#: The raw report table's leaf columns, in the declared order.  The dots are
#: part of the column names: each is the path of a leaf in the report
#: document.  All values are text.
REPORT_COLUMNS = [
    "Control.Title",
    "Control.DateTime",
    "Control.Status",
    "Control.EditorialOffice",
    "Control.PublishingOffice",
    "Head.Title",
    "Head.ReportDateTime",
    "Head.TargetDateTime",
    "Head.EventID",
    "Head.InfoType",
    "Head.Serial",
    "Head.InfoKind",
    "Head.InfoKindVersion",
    "Head.Headline.Text",
    "Head.enTitle",
    "Body.Earthquake.OriginTime",
    "Body.Earthquake.ArrivalTime",
    "Body.Earthquake.Hypocenter.Area.Name",
    "Body.Earthquake.Hypocenter.Area.Code",
    "Body.Earthquake.Hypocenter.Area.Coordinate",
    "Body.Earthquake.Hypocenter.Area.enName",
    "Body.Earthquake.Magnitude",
    "Body.Intensity.Observation.MaxInt",
    "Body.Intensity.Observation.Pref",
    "Body.Comments.ForecastComment.Text",
    "Body.Comments.ForecastComment.Code",
    "Body.Comments.ForecastComment.enText",
    "Body.Comments.VarComment.Text",
    "Body.Comments.VarComment.Code",
    "Body.Comments.VarComment.enText",
    "Head.Headline.Information.Item.Kind.Name",
    "Head.Headline.Information.Item.Areas.Area",
    "Body.Earthquake.Hypocenter.Area.DetailedName",
    "Body.Earthquake.Hypocenter.Area.DetailedCode",
    "Body.Earthquake.Hypocenter.Source",
    "Body.Comments.FreeFormComment",
    "Head.Headline.Information.Item.Areas.Area.Name",
    "Head.Headline.Information.Item.Areas.Area.Code",
    "Body.EarthquakeInfo.InfoKind",
    "Body.EarthquakeInfo.InfoSerial.Name",
    "Body.EarthquakeInfo.InfoSerial.Code",
    "Body.EarthquakeInfo.Text",
    "Body.EarthquakeInfo.Appendix",
]

#: Headline columns whose shape varies between reports; dropped from the raw
#: table when present.  Longer names below them stay.
UNSTABLE_REPORT_COLUMNS = [
    "Head.Headline.Information",
    "Head.Headline.Information.Item",
]

#: The four report leaves read downstream and their readable names.
REPORT_RENAMES = {
    "Body.Earthquake.Hypocenter.Area.Coordinate": "coordinate",
    "Body.Earthquake.Hypocenter.Area.enName": "hypocenterName",
    "Body.Earthquake.Magnitude": "magnitude",
    "Body.Earthquake.OriginTime": "originTime",
}


#: The raw report table: lineage columns, then every report leaf as text.
RAW_REPORTS = T.StructType(
    [T.StructField("fetch_id", T.LongType()), T.StructField("fetched_at", T.TimestampType())]
    + [T.StructField(c, T.StringType()) for c in REPORT_COLUMNS]
)

"""What the snapshot history tells beyond its rows: repaired measures, daily
series without gaps and temperature maps between the stations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railcast import schemas
from railcast.functions.geo import EARTH_RADIUS_KM, haversine_km
from railcast.operators.keyed_values import with_values

#: Grid points of the temperature map for each degree.
PER_DEGREE = 10
#: A reading this near to a grid point, in km, is a reading at it.
AT_POINT_KM = 0.001


def _value(c: str) -> Column:
    """A measure, with NaN as NULL."""
    return F.when(~F.isnan(c), F.col(c))


def _finite(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))


def repaired_history(history: DataFrame) -> DataFrame:
    """Each station once per run, its lost measures taken from its cluster.

    The stations of a cluster share one reading per run, so a measure that is
    missing in all rows of a station is that of any other row of its cluster and
    run.  Where values differ, the largest counts.  Repairing the result again
    changes nothing.
    """
    key = ["run_id", "name", "latitude", "longitude", "cluster"]
    measures = [F.max(_value(m)).alias(m) for m in schemas.MEASURES]
    stations = history.groupBy(*key).agg(*measures, F.max("timestamp").alias("timestamp"))
    shared = history.groupBy(F.struct("run_id", "cluster").alias("lookup")).agg(F.struct(*measures).alias("shared"))
    known = F.col("run_id").isNotNull() & F.col("cluster").isNotNull()
    joined = with_values(stations.withColumn("lookup", F.when(known, F.struct("run_id", "cluster"))), shared, "lookup", "name")
    return joined.select(*key, *(F.coalesce(m, f"shared.{m}").alias(m) for m in schemas.MEASURES), "timestamp")


def daily_temperature(history: DataFrame) -> DataFrame:
    """A temperature for each position and UTC day from its first to its last
    measured day.

    That of a measured day is the mean of its distinct readings.  Days between two
    measured ones lie on the straight line between them.
    """
    place = ["latitude", "longitude"]
    readings = history.where(_finite("temperature_2m")).select(*place, "timestamp", "temperature_2m").distinct()
    days = readings.groupBy(*place, F.to_date("timestamp").alias("day")).agg(F.avg("temperature_2m").alias("temperature")).where("day IS NOT NULL")
    in_order = Window.partitionBy(*place).orderBy("day")
    spans = days.select(
        "*", F.lead("day").over(in_order).alias("next_day"), F.lead("temperature").over(in_order).alias("next_temperature")
    ).withColumn("days", F.coalesce(F.date_diff("next_day", "day"), F.lit(1)))
    each = spans.select("*", F.explode(F.sequence(F.lit(0), F.col("days") - 1)).alias("passed"))
    rise = (F.col("next_temperature") - F.col("temperature")) * F.col("passed") / F.col("days")
    measured = F.col("passed") == 0
    return each.select(
        *place,
        F.date_add("day", F.col("passed")).alias("day"),
        measured.alias("measured"),
        F.when(measured, F.col("temperature")).otherwise(F.col("temperature") + rise).alias("temperature"),
    )


def _grid_points(readings: DataFrame, radius_km: float) -> DataFrame:
    """``readings`` with each grid point (``grid_row``, ``grid_col``) that may be
    within the radius.  How far a row of the grid reaches east and west follows
    from the distance formula, so it also holds at the poles."""
    slack = 1e-6
    angle = radius_km / EARTH_RADIUS_KM
    reach = F.degrees(F.lit(angle)) + slack
    last_row, columns = 90 * PER_DEGREE, 360 * PER_DEGREE
    rows = F.sequence(
        F.greatest(F.ceil((F.col("lat") - reach) * PER_DEGREE), F.lit(-last_row)).cast("int"),
        F.least(F.floor((F.col("lat") + reach) * PER_DEGREE), F.lit(last_row)).cast("int"),
    )
    by_row = readings.where(F.col("lat").between(-90, 90)).select("*", F.explode(rows).alias("grid_row"))
    lat, row = F.radians("lat"), F.radians(F.col("grid_row") / PER_DEGREE)
    left = F.pow(F.sin(F.lit(angle / 2)), 2) - F.pow(F.sin((row - lat) / 2), 2)
    across = F.greatest(left, F.lit(0.0)) / F.greatest(F.cos(lat) * F.cos(row), F.lit(1e-12))
    width = F.degrees(2 * F.asin(F.sqrt(F.least(across, F.lit(1.0))))) + slack
    first = F.ceil((F.col("lon") - width) * PER_DEGREE).cast("int")
    last = F.floor((F.col("lon") + width) * PER_DEGREE).cast("int")
    by_row = by_row.select("*", first.alias("first"), F.least(last, first + (columns - 1)).alias("last")).where("first <= last")
    each = by_row.select("*", F.explode(F.sequence("first", "last")).alias("column"))
    return each.withColumn("grid_col", (F.pmod(F.col("column") + columns // 2, F.lit(columns)) - columns // 2).cast("int"))


def temperature_map(history: DataFrame, radius_km: float) -> DataFrame:
    """For each run, the temperature at every grid point with a reading within
    ``radius_km``: the mean of these readings, weighted by 1 / distance squared.
    Where readings lie at the point itself, only they count."""
    readings = history.where(_finite("temperature_2m")).select(
        "run_id", F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon"), "temperature_2m"
    ).distinct()
    km = haversine_km("lat", "lon", F.col("grid_row") / PER_DEGREE, F.col("grid_col") / PER_DEGREE)
    near = _grid_points(readings, radius_km).withColumn("km", km).where(F.col("km") <= radius_km)
    at_point = F.col("km") <= AT_POINT_KM
    weight = F.when(~at_point, 1 / (F.col("km") * F.col("km")))
    sums = near.groupBy("run_id", "grid_row", "grid_col").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(F.when(at_point, F.col("temperature_2m"))).alias("here"),
        F.sum(weight * F.col("temperature_2m")).alias("weighted"),
        F.sum(weight).alias("weights"),
    )
    return sums.select("run_id", "grid_row", "grid_col", "readings", F.coalesce("here", F.col("weighted") / F.col("weights")).alias("temperature"))

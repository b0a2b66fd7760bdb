"""Weather-provider request addresses and response decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from railcast.functions import json as js
from railcast.functions.geo import seven_places
from railcast.schemas import MEASURES

#: Forecast endpoint of the weather provider the landed responses came from.
WEATHER_API_BASE = "https://api.weather.example/v1/forecast"

#: Fixed query parameters after the coordinates: an hourly temperature
#: series, the regional model, and the five current-conditions variables.
REQUEST_SUFFIX = (
    "&hourly=temperature_2m&models=jma_seamless"
    "&current=temperature_2m,is_day,precipitation,wind_speed_10m,wind_direction_10m"
)


def request_url(base: str, lat, lon) -> Column:
    """Request address for one point; coordinates printed with seven places."""
    return F.concat(
        F.lit(base),
        F.lit("?latitude="),
        seven_places(lat),
        F.lit("&longitude="),
        seven_places(lon),
        F.lit(REQUEST_SUFFIX),
    )


def current_measures(doc) -> list[Column]:
    """The five ``current`` values of a parsed response, by name: numbers as
    is, the string NaN as NaN, anything else NULL."""
    return [js.number_or_nan(doc, ["current", m]).alias(m) for m in MEASURES]


def has_current(doc) -> Column:
    return js.is_object(doc, ["current"])

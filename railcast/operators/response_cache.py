"""Lookups in a table of landed responses, in place of calls to a service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cached_lookup(
    requests: DataFrame,
    responses: DataFrame,
    now: F.Column,
    ttl_seconds: int = 3600,
    keys: tuple[str, str] = ("latitude", "longitude"),
    response_keys: tuple[str, str] = ("req_latitude", "req_longitude"),
    valid: F.Column | None = None,
) -> DataFrame:
    """Serve ``requests`` from landed ``responses`` younger than the TTL.

    A response qualifies when its key equals the request's, it landed by
    ``now`` and ``now - ttl < fetched_at <= now`` (plus ``valid``).  Output:
    the request keys, ``hit`` and the latest qualifying ``response_id``
    (ties: larger id); misses must be fetched.
    """
    cond = (
        (F.col("landed_at") <= now)
        & (F.col("fetched_at") <= now)
        & (F.col("fetched_at") > now - F.expr(f"INTERVAL {int(ttl_seconds)} SECONDS"))
    )
    if valid is not None:
        cond = cond & valid
    fresh = responses.where(cond).groupBy(*response_keys).agg(
        F.max_by("response_id", F.struct("fetched_at", "response_id")).alias("response_id")
    )
    joined = requests.join(
        fresh,
        (requests[keys[0]] == fresh[response_keys[0]]) & (requests[keys[1]] == fresh[response_keys[1]]),
        "left",
    )
    return joined.select(
        requests[keys[0]],
        requests[keys[1]],
        fresh["response_id"].isNotNull().alias("hit"),
        fresh["response_id"],
    )

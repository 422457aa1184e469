"""Great-circle distance on a sphere."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius used by the forecast, in kilometres.
EARTH_RADIUS_KM = 6367.0


def _col(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def great_circle_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance between two points given in degrees (columns or numbers).

    distance = 2 r asin(sqrt(sin^2((p2 - p1) / 2) + cos p1 cos p2 sin^2((l2 - l1) / 2))).
    """
    p1, l1, p2, l2 = (F.radians(_col(v)) for v in (lat1, lon1, lat2, lon2))
    a = F.pow(F.sin((p2 - p1) / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin((l2 - l1) / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(a))


def point_distance_km(lat, lon, point_lat, point_lon, radius_km: float = EARTH_RADIUS_KM,
                      swap_axes: bool = False) -> Column:
    """Distance from (lat, lon) to a point. ``swap_axes`` feeds longitudes where latitudes belong and back, for both
    ends, which reproduces forecasts made with the axes exchanged."""
    if swap_axes:
        return great_circle_km(lon, lat, point_lon, point_lat, radius_km)
    return great_circle_km(lat, lon, point_lat, point_lon, radius_km)

"""WGS84 point geometries and GeoJSON features as Spark structs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_coordinates(latitude: Column | str = "latitude", longitude: Column | str = "longitude") -> Column:
    """Both coordinates present, latitude in [-90, 90] and longitude in [-180, 180]; never NULL."""
    lat, lon = _col(latitude), _col(longitude)
    return F.coalesce(lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0), F.lit(False))


def point(longitude: Column | str = "longitude", latitude: Column | str = "latitude") -> Column:
    """A GeoJSON Point geometry, longitude first."""
    return F.struct(
        F.lit("Point").alias("type"),
        F.array(_col(longitude).cast("double"), _col(latitude).cast("double")).alias("coordinates"),
    )


def feature(properties: list[str], longitude: str = "longitude", latitude: str = "latitude") -> Column:
    """A GeoJSON Feature struct: the given columns as properties and a point geometry."""
    return F.struct(
        F.lit("Feature").alias("type"),
        F.struct(*[F.col(c) for c in properties]).alias("properties"),
        point(longitude, latitude).alias("geometry"),
    )


def feature_json(properties: list[str], longitude: str = "longitude", latitude: str = "latitude") -> Column:
    """The feature as JSON text, NULL properties written as null rather than dropped."""
    return F.to_json(feature(properties, longitude, latitude), {"ignoreNullFields": "false"})


def map_tile(zoom: int, longitude: str = "longitude", latitude: str = "latitude") -> tuple[Column, Column]:
    """(x, y) of the Web Mercator tile that holds a point; tile 0/0 is in the north-west.

    Points beyond the edge of the map, the poles among them, belong to the
    first or last row, longitude 180 to the last column.
    """
    n = 1 << zoom
    angle = F.radians(_col(latitude))
    stretch = F.tan(angle) + 1 / F.cos(angle)
    x = F.floor(n * (_col(longitude) + 180) / 360)
    # At the south pole the stretch is zero or less and has no logarithm.
    y = F.when(stretch <= 0, F.lit(n - 1)).otherwise(F.floor(n * (1 - F.ln(stretch) / F.pi()) / 2))
    inside = lambda v: F.least(F.greatest(v, F.lit(0)), F.lit(n - 1)).cast("int")
    return inside(x), inside(y)


EARTH_RADIUS = 6_371_008.8  # metres, mean radius


def great_circle(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Metres between two points along the surface of a sphere."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    squared = half(latitude, other_latitude) + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * half(longitude, other_longitude)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(squared, F.lit(1.0))))


def cube(side: float, latitude: str = "latitude", longitude: str = "longitude") -> list[Column]:
    """Numbers along three axes of the cube of ``side`` metres that holds a point of the globe.

    Unlike cells of degrees, cubes are equally large everywhere and have no edge at longitude 180.
    """
    lat, lon = F.radians(_col(latitude)), F.radians(_col(longitude))
    axes = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    return [F.floor(EARTH_RADIUS * a / side) for a in axes]

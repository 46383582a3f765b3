"""PROJJSON definitions of each CRS in the study, used by GIS tools to georeference layers."""

from cinderband.config import GDA94, GDA2020, WGS84
from cinderband.functions import crs

_GRS80 = {
    "name": "GRS 1980",
    "semi_major_axis": 6378137,
    "inverse_flattening": 298.257222101,
}
_WGS84 = {
    "name": "WGS 84",
    "semi_major_axis": 6378137,
    "inverse_flattening": 298.257223563,
}

# Name, datum and ellipsoid of each geographic CRS, from the EPSG registry.
_GEOGRAPHIC_SYSTEMS = {
    GDA94: ("GDA94", "Geocentric Datum of Australia 1994", _GRS80),
    GDA2020: ("GDA2020", "Geocentric Datum of Australia 2020", _GRS80),
    WGS84: ("WGS 84", "World Geodetic System 1984", _WGS84),
}


def describe_crs(epsg: int) -> dict:
    """Return the PROJJSON object for a geographic CRS or a Map Grid of Australia (MGA) zone."""
    return _geographic_crs(epsg) if epsg in _GEOGRAPHIC_SYSTEMS else _mga_zone_crs(epsg)


def _geographic_crs(epsg: int) -> dict:
    name, datum, ellipsoid = _GEOGRAPHIC_SYSTEMS[epsg]
    axes = [
        _axis("Geodetic latitude", "Lat", "north", "degree"),
        _axis("Geodetic longitude", "Lon", "east", "degree"),
    ]
    return {
        "type": "GeographicCRS",
        "name": name,
        "datum": {
            "type": "GeodeticReferenceFrame",
            "name": datum,
            "ellipsoid": ellipsoid,
        },
        "coordinate_system": {"subtype": "ellipsoidal", "axis": axes},
        "id": _epsg_id(epsg),
    }


def _mga_zone_crs(epsg: int) -> dict:
    parameters = (
        ("Latitude of natural origin", 0, "degree", 8801),
        ("Longitude of natural origin", crs.central_meridian(epsg), "degree", 8802),
        ("Scale factor at natural origin", 0.9996, "unity", 8805),
        ("False easting", 500_000, "metre", 8806),
        ("False northing", 10_000_000, "metre", 8807),
    )
    zone = crs.MAP_ZONES[epsg]
    axes = [
        _axis("Easting", "E", "east", "metre"),
        _axis("Northing", "N", "north", "metre"),
    ]
    return {
        "type": "ProjectedCRS",
        "name": f"GDA2020 / MGA zone {zone}",
        "base_crs": _geographic_crs(GDA2020),
        "conversion": {
            "name": f"Map Grid of Australia zone {zone}",
            "method": {"name": "Transverse Mercator", "id": _epsg_id(9807)},
            "parameters": [
                {"name": name, "value": value, "unit": unit, "id": _epsg_id(code)}
                for name, value, unit, code in parameters
            ],
        },
        "coordinate_system": {"subtype": "Cartesian", "axis": axes},
        "id": _epsg_id(epsg),
    }


def _axis(name: str, abbreviation: str, direction: str, unit: str) -> dict:
    return {
        "name": name,
        "abbreviation": abbreviation,
        "direction": direction,
        "unit": unit,
    }


def _epsg_id(code: int) -> dict:
    return {"authority": "EPSG", "code": code}

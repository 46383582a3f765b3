"""Exceptions that fail a job."""


class JobError(Exception):
    """Base error for invalid inputs or settings, with a user-facing message."""


class MissingInputError(JobError):
    """An input file, folder or stored table does not exist."""


class SettingError(JobError):
    """A setting is missing or invalid."""


class GeometryGateError(JobError):
    """Geometry was lost during projection to metres, so a spatial join would silently miss it."""


class CoordinateSystemError(JobError):
    """A geometry column's CRS is missing or not supported by the operation."""


class ServiceError(JobError):
    """A feature service request failed."""

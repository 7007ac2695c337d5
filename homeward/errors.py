"""Exceptions that callers of the jobs can handle."""


class HomewardError(Exception):
    """Base class of the errors raised by this library."""


class InputError(HomewardError, ValueError):
    """An input is missing required columns, rows or settings."""


class NotFoundError(HomewardError, LookupError):
    """A source path, table or model does not exist."""


class IntegrityError(HomewardError):
    """Newly written rows failed validation and were not published."""


class RefreshError(HomewardError):
    """A warehouse refresh ended before all of its steps had succeeded."""

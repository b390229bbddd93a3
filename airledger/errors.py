"""Exceptions raised by airledger jobs."""


class AirledgerError(Exception):
    """Base class for all airledger exceptions."""


class ConfigurationError(AirledgerError):
    """The job cannot run safely with the current session or job configuration."""


class MissingSourceError(AirledgerError):
    """A required input file or table does not exist."""


class ValidationError(AirledgerError):
    """The data failed a validation check that blocks the write."""


class DatabaseError(AirledgerError):
    """The relational database is unreachable or rejected a statement."""


class ConvergenceError(AirledgerError):
    """An iterative fit did not converge within its tolerance."""

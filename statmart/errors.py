"""Exceptions that callers can handle."""


class InputError(ValueError):
    """Raised when an input is invalid or unusable."""


class MissingInputError(InputError):
    """A feed that a job needs has not been delivered."""

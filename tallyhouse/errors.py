"""Exceptions raised by Tallyhouse jobs."""


class TallyhouseError(Exception):
    """Base class for errors with a user-facing message."""


class MissingInputError(TallyhouseError):
    """A required input table or directory does not exist."""


class LocationInUseError(TallyhouseError):
    """The output location contains unrelated files, which jobs never overwrite."""


class VerificationError(TallyhouseError):
    """Data failed validation. If it was newly written, it was not published."""


class QueryError(TallyhouseError):
    """A user's query could not be executed."""


class UnknownModelError(TallyhouseError):
    """No model was saved under the requested name or version."""


class NotEnoughDataError(TallyhouseError):
    """There is not enough data to fit the model."""

"""Exception types that callers can handle separately."""


class InvalidInputError(ValueError):
    """Raised when landed input is missing, unreadable or lacks a required column."""


class VerificationError(RuntimeError):
    """Raised when data read back after a write does not match the expected data."""

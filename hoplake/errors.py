"""Exceptions raised by jobs so that a scheduler can mark the task as failed."""


class LakeError(Exception):
    """Base class for all hoplake errors."""


class InvalidRecordError(LakeError, ValueError):
    """Raised when a delivered record is missing required fields."""


class FetchError(LakeError):
    """Raised when a feed's pagination does not reach the terminating empty page."""


class ThresholdError(LakeError):
    """Raised when a stored layer's row count is below a critical threshold."""


class StepFailedError(LakeError):
    """Raised when a step fails for at least one date. ``reports`` holds every date's outcome."""

    def __init__(self, message: str, reports: list):
        super().__init__(message)
        self.reports = reports

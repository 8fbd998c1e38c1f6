"""Exceptions raised to abort a job when a check fails."""


class DataValidationError(ValueError):
    """Raised when an input file is missing or fails a validation rule."""

    def __init__(self, file_name: str, rule: str, detail: str):
        super().__init__(f"{file_name} fails {rule}: {detail}")
        self.file_name = file_name
        self.rule = rule


class IncoherentForecastError(RuntimeError):
    """Raised when a hierarchy level of a forecast does not sum to the grand total."""


class NotTrainedError(RuntimeError):
    """Raised when forecasts are requested from an untrained model."""

"""Exceptions for problems that a job's caller can fix."""


class DealcastError(Exception):
    """Base class for all exceptions that the library raises explicitly."""


class InputError(DealcastError, ValueError):
    """An input is missing, lacks a required column or contains invalid values."""


class FeatureError(InputError, TypeError):
    """A feature is missing, or its data type does not match its numeric or categorical role."""


class FittingError(DealcastError, ValueError):
    """A model cannot be fitted on the training data."""


class RunFolderError(DealcastError):
    """A run directory does not contain the artifacts that the job requires."""


class ConfigurationError(DealcastError):
    """The Spark session is missing a required configuration setting."""

"""Exceptions that jobs raise to fail fast on missing or invalid inputs."""


class NewsloomError(Exception):
    """Base class for errors that a user can fix without changing code."""


class MissingInputError(NewsloomError, FileNotFoundError):
    """A table, result file or saved model was not found at the expected path."""


class InvalidInputError(NewsloomError, ValueError):
    """An input or argument is present but invalid."""

"""Exceptions that abort a job before it publishes any output."""


class MissingInputError(FileNotFoundError):
    """A required table, directory or published version does not exist."""


class InvalidInputError(ValueError):
    """An input exists but fails validation, for example because a required column is missing."""


class SizeLimitError(RuntimeError):
    """An object that must fit in a single process, such as a model, exceeds its size limit."""

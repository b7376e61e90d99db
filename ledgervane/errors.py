"""Exceptions raised when a job cannot continue."""


class JobError(Exception):
    """A job cannot run on the given input or settings; the message says what to fix."""


class MissingInputError(JobError):
    """A required table, file or column is missing."""


class BadInputError(JobError):
    """An atomic load encountered unreadable input."""

"""Exceptions raised by Starcast jobs."""


class StarcastError(Exception):
    """Base class for all Starcast exceptions."""


class BadInputError(StarcastError):
    """Raised in strict mode for invalid rows that lenient mode would skip or quarantine."""


class NoPublishedVersionError(StarcastError):
    """A folder holds no finished version: it is empty, or its writer stopped half-way."""


class ConcurrentWriteError(StarcastError):
    """Raised when another writer has already published the same version."""

"""Custom exceptions raised by the library."""


class SchemaMismatchError(ValueError):
    """Raised when rows or files don't match the table's declared schema."""


class DataQualityError(ValueError):
    """Raised when a job in strict mode encounters a row that would be rejected."""


class ConcurrentCommitError(RuntimeError):
    """Raised when another writer has modified the warehouse since this writer read it."""


class MissingTableError(ValueError):
    """Raised when a report requires a table that is neither in the warehouse nor available from a source."""

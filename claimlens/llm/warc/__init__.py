"""Web archives in the WARC 1.1 format, with one gzip member per record."""

from claimlens.llm.warc.archives import (
    list_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)

__all__ = ["list_archives", "read_archives", "resolve_revisits", "write_archives"]

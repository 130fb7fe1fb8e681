"""PII detection and redaction: match validated formats first, then detect other identifiers from their context."""

from claimlens.llm.pii.bootstrap import Bootstrap
from claimlens.llm.pii.spans import find_personal_data, redact_personal_data

__all__ = ["Bootstrap", "find_personal_data", "redact_personal_data"]

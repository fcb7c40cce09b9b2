"""Text sinks: unquoted count lines, replaced bucket files, appended CRLF lines."""

__all__ = []

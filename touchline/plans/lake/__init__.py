"""The document lake: file ingestion, document parsing and load history."""

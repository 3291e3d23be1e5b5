"""CSV ingestion: parsing typed records, quarantining malformed ones, and detecting format drift."""

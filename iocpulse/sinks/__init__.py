"""Writers: tables, text lines, the alert outbox and the search index."""

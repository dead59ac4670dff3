"""Readers for raw feeds: typed records, text and day files, JDBC tables and stream feeds."""

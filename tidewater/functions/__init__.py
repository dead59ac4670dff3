"""Column expressions: log-line parsing, JSON decoding, geodesy, text and collection helpers."""

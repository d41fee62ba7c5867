"""File format options shared by all readers and writers."""

from quotemill.schema import TICKER_COLUMNS

# Text formats truncate timestamps to milliseconds by default.
MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# For CSV files with line breaks in quoted values. An explicit `lineSep` preserves those line breaks.
MULTI_LINE_OPTIONS = {"multiLine": "true", "lineSep": "\n"}

# Ticker columns have high cardinality within a file. Building Parquet dictionaries for them, only
# to fall back to plain encoding, doubles the write time.
TICKER_NO_DICTIONARY_OPTIONS = {
    f"parquet.enable.dictionary#{column}": "false" for column in TICKER_COLUMNS
}

# For intermediate tables, whose size on disk should also be a reasonable estimate of their size in memory.
NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}

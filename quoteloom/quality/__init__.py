"""Data quality reports for polls, messages, staged columns, join keys and quotes."""

"""Batch loads from staging into the wide table and star schema, plus table maintenance."""

"""Incremental table updates from change feeds and reloads of recent days, without a full rebuild."""

"""Data quality: model checks, raw table audits and check run history."""

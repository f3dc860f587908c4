"""Alerts for balance changes and failed data quality checks. Alerts are table rows; no notifications are sent."""

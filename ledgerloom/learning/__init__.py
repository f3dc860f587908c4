"""ML models for payment failure prediction, organization segmentation, balance forecasting and anomaly detection."""

"""Models for fraud scoring, anomaly detection, customer segmentation and volume forecasting."""

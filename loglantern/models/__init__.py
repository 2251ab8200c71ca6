"""Models trained on the logs: prediction, forecasting, clustering, anomaly detection and routes."""

"""Models trained on sensor readings: forecasting, zone types, imputation and drift detection."""

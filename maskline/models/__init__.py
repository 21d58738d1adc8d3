"""Models trained on the records: entity resolution, country imputation and anomaly detection."""

"""Models trained on the ledger: credit risk, categorization, segmentation, forecasting and anomaly detection."""

"""Models trained on the ledger: segmentation, classification, recommendation and forecasting."""

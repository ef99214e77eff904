"""Price, clustering and churn models, with train/test splits, feature encoding and metrics."""

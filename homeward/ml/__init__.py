"""Adoption forecasting with Spark ML: train/test splits, feature encoding, boosted trees, evaluation and tuning."""

"""Model training, tuning and inference."""

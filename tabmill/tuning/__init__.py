"""Model validation and hyperparameter tuning."""

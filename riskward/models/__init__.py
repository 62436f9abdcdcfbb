"""Mortality classifiers, hyperparameter tuning and model explainability."""

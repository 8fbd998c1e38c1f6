"""Forecasting models trained on feature rows."""

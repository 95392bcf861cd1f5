"""Forecasting models, each fitted to all series in a series table at once."""

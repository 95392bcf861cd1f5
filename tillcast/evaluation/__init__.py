"""Forecast evaluation against actuals, and selection of the best model or source."""

"""Models for regression, classification, clustering, forecasting and fuzzy matching."""

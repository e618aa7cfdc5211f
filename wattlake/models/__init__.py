"""Forecasting, estimation and scoring models trained on the staged tables."""

"""Preprocessing, regression models and model selection."""

"""Scoring, segmentation and forecasting models trained on the access records."""

"""Churn, completion, forecast, segmentation and recommender models trained on viewing history."""

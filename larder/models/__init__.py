"""Prediction and recommendation models trained on the order history."""

"""Collaborative filtering models trained on ratings only."""

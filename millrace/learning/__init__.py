"""Data preparation, model training and evaluation."""

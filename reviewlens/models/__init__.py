"""Fitted model parameters and vectorized inference on Arrow batches of reviews."""

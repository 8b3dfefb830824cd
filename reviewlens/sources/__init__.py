"""Input tables, output directories, the prediction log and saved models."""

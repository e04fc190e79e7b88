"""Machine learning models, each with functions for training, inference and evaluation."""

"""Text quality and toxicity classifiers."""

"""Classical classifiers used as baselines for neural networks."""

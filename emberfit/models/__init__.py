"""What a model is, the arithmetic that tasks run on it, and where its versions are kept."""

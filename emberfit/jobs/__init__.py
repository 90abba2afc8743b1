"""End-to-end batch jobs that take DataFrames, write results and quarantine invalid input."""

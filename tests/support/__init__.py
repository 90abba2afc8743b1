"""Test helpers, including simple, unoptimized reference implementations of library logic."""

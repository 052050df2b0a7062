"""Reusable ``DataFrame`` transformations: cleaning rules and skew-safe building blocks."""

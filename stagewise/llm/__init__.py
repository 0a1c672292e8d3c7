"""Operators that turn raw text tables into training data, each one a Spark job."""

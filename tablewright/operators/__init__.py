"""Reusable DataFrame operators: relational, profiling, dependencies, text, HTML, features and models."""

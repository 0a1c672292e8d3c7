"""Runnable jobs: multi-step work with side effects, and named jobs over a folder of tables."""

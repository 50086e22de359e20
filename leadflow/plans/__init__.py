"""Runnable jobs: analyses, loading and report runs over a folder of tables."""

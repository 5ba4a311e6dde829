"""Composed jobs: extraction, registries, wide views, reports and whole runs."""

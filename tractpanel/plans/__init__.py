"""Composed plans: the panel build, analyses, packages and incremental refresh."""

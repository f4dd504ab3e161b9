"""Fitting, scoring and selection of next-day direction classifiers."""

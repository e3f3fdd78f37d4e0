"""Pricing, ordered folds, order and stock write jobs, and data-quality checks."""

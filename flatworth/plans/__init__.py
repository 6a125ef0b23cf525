"""Batch jobs. Each takes its paths and settings as arguments and can be rerun after an interruption."""

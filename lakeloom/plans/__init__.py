"""Batch jobs per domain, each with SQL stating its expected results beside it."""

"""Pipelines and runnable jobs over data set folders."""

"""Pipelines: production and registry loading, the warehouse load and the reports."""

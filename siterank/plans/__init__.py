"""Pipelines and jobs built from the operators, and the named queries."""

"""Pipelines composed from the operators, and the jobs that run them over table folders."""

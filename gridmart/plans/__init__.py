"""Analyses and pipelines built from the operators."""

"""Analyses that transform input DataFrames into reports."""

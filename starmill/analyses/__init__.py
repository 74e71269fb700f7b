"""Descriptive analyses that transform rating and film DataFrames into chart-ready tables."""

"""Transformations from DataFrames of sale lines or stored reports to result DataFrames."""

"""Analyses from the sales lines (and cleaned tables) to result DataFrames.

Every operator is a plain function from DataFrames to a DataFrame: lazy,
never collecting or caching, so callers can compose, filter and write the
result and Catalyst sees the whole plan.
"""

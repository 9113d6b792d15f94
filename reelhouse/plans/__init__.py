"""Report and pipeline plans, each a function from tables to a DataFrame."""

"""Reusable DataFrame operators: de-duplication, attribution joins, top-k, graphs, sampling."""

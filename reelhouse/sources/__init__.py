"""Readers: raw table exports, warehouse tables and SQL-text dumps."""

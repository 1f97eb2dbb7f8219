"""Readers for the landed change-log tables and for fetched record pages."""

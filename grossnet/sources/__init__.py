"""Readers for the sales model tables and the corrections feed."""

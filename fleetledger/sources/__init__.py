"""Readers for fleet tables and exports, and storage for results."""

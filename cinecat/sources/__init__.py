"""Readers, writers and catalog-table operations."""

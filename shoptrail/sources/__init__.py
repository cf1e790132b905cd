"""Readers, writers and catalog entries for the Bronze, Silver and Gold layers."""

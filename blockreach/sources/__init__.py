"""Readers for tables, delivery folders and map layers."""

"""Readers and writers for review exports."""

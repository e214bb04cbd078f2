"""Readers for broker feeds, log files and dictionary files."""

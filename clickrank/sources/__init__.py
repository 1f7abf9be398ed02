"""Readers and writers for raw logs, target templates, stage tables and output files."""

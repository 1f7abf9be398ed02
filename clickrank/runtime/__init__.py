"""Helpers for running on a cluster: sessions, shared storage, size limits and parallel jobs."""

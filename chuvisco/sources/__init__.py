"""Readers: source tables, recorded or live HTTP responses, and JSON payloads."""

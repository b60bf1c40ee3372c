"""Continuous ingest of landed measurement pages."""

__all__ = []

"""Readers and writers for raw price files, news API responses, input logs and published tables."""

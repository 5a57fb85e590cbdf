"""Readers for landed tables and parsers for the payloads they carry."""

"""Scans of the point-of-sale tables and parsing of the inbound feeds."""

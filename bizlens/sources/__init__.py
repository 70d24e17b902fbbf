"""Readers and writers for landed files, table extracts and exports."""

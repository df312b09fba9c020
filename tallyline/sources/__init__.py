"""Readers and writers: source tables, keyed topic folders, extracts and exports."""

"""Readers, the fetch client, landing of fetched documents, and sinks."""

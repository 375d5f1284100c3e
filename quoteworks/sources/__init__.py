"""Readers and writers: text datasets, reports, split files, warehouse tables."""

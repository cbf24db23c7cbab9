"""Readers and writers: warehouse tables, CSV files, model folders and upserted tables."""

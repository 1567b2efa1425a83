"""Readers and writers: warehouse tables, behaviour text lines and the keyed result store."""

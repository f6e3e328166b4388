"""Readers and writers: warehouse tables, raw uploaded files (CSV in any encoding, .xlsx), CSV export."""

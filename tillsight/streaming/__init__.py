"""Incremental and streaming jobs: staged loading of new uploads, running monthly revenue, reply parsing."""

"""Ingest sources: database outbox polls, landing-folder files and the salesperson service."""

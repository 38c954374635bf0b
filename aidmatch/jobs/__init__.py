"""Batch jobs that write tables: replay, publishing, the archive and the contact directory."""

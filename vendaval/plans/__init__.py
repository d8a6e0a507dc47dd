"""Idempotent batch jobs that build and maintain warehouse tables."""

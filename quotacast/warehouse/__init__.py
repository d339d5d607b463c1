"""Incrementally maintained warehouse tables. Every update is atomic and idempotent."""

"""Durable sinks. All writes are idempotent, so they can be safely retried after a failure."""

"""Output sinks. All writes are atomic and idempotent."""

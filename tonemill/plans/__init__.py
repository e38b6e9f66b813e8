"""End-to-end batch jobs that compose operators and models and write their results idempotently."""

"""Structured Streaming jobs for device telemetry.

Each ``start_*`` function takes an event stream and a lakehouse and returns the running query. It
checkpoints to that lakehouse and resumes from there, applying each micro-batch exactly once. Each
``catch_up_*`` function runs its job over the file backlog, stops, and returns the table.
"""

"""Structured Streaming jobs that update tables as new files arrive.

Updates can arrive weeks late and must not be dropped, so the jobs use no watermarks. State that would grow
without bound in the state store is persisted to a table instead. Each micro-batch is published atomically,
and replaying one after a restart is idempotent.
"""

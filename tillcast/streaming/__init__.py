"""Structured Streaming jobs that incrementally update tables as reports, revisions and rates arrive.

The jobs use no watermarks, so corrections are applied no matter how late they arrive. All writes are idempotent,
so a job interrupted at any point resumes from its checkpoint without losing or duplicating rows.
"""

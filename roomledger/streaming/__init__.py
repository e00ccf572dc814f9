"""Structured Streaming versions of the booking jobs.

Each job reads a folder that grows as files arrive, keeps its progress in a
checkpoint folder so a restart resumes where it stopped, and writes results
so that re-running a micro-batch rewrites the same output instead of adding
to it.
"""

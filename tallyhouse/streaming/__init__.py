"""Streaming jobs that update tables incrementally as files arrive.

Each stream processes all available input and stops; the next call resumes from its checkpoint.
Results are independent of arrival order, batch boundaries and restarts.
"""

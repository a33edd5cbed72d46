"""Structured Streaming jobs that incrementally update stored tables.

Results and corrections can arrive months late, so no watermark can safely finalize a game. State is therefore
kept in the stored tables themselves, and each micro-batch is merged into them in a single commit.
"""

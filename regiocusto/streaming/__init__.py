"""Structured Streaming jobs: incremental survey loading and the
collection-attempts monitor.  Both keep their progress in a checkpoint
folder, so a stopped job resumes where it left off."""

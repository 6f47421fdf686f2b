"""Structured Streaming jobs that incrementally update tables as files arrive in a directory.

No job uses a watermark, so corrections are applied however late they arrive. Writes are keyed by
batch ID, so a restarted job resumes from its checkpoint in `out_dir` without losing or duplicating
rows. Each run processes only new files. Input files must appear atomically: write them to a
staging location, then move them in.
"""

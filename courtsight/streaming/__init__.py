"""Streaming jobs that incrementally update tables as files arrive in the input directory.

Each job checkpoints its progress and state in its output directory, so it can restart without
losing or double-counting rows. No job uses a watermark, so late records are never dropped.
"""

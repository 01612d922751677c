"""Structured Streaming jobs: popularity, pair dedup, raw-file loading and depots.

Every job reads a landing folder as a stream, keeps its progress and state in
a checkpoint folder, and writes its results so that a restart at any batch
boundary neither loses nor repeats input.  Each job function runs the stream
until all available input is processed and returns the result table.
"""

"""Structured Streaming jobs over a landing folder of trip CSV files.

Files are picked up one per micro-batch in arrival (modification time)
order, with the set of files already read kept in the query's checkpoint,
so a restart resumes where the last run stopped and a file is never read
twice. Nothing is windowed or expired: late trips update their own past
weeks, and no watermark drops them.
"""

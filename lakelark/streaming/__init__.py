"""Structured Streaming jobs over the landing lake.

Each job is a streaming query over a lake folder that batches land in.  Run
with ``Trigger.AvailableNow`` after each landing (or continuously with a
processing-time trigger): progress lives in the checkpoint, so a stopped job
resumes where it left off, neither losing nor repeating a batch.
"""

"""Structured Streaming jobs.

:mod:`landing` takes landed files into a packet table, each path once.  :mod:`windows` sums
streams of packets and words per window in Spark's own state, which a watermark frees.
:mod:`answers` puts questions to the seconds that the watermark has closed, and :mod:`live`
runs the whole monitor on a folder of text files.  All resume from their checkpoints.
"""

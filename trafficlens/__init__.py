"""trafficlens: windowed network-traffic analytics on Spark.

Packets are summed per source address or protocol over sliding windows, and
each window answers standing questions: who sends the most (top-k), who takes
too large a share (heavy hitters), who is unusual (deviation outliers) and how
the traffic is split (traffic mix).  The same DataFrame operators serve batch
history and Structured Streaming.

Layout:

* ``functions``  column expressions (time panes, field parsing, hash draws)
* ``sources``    table readers, the landing folder, result writers
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      complete jobs over a folder of tables, with reference SQL
* ``streaming``  Structured Streaming jobs with checkpoints
"""

__version__ = "0.1.0"

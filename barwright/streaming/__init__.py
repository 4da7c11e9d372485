"""Structured Streaming jobs.

Rows can arrive months late and must still be processed, which rules out watermarks, and a state
store without a watermark would grow unbounded. Each job therefore keeps its state in partitioned
tables. A micro-batch covers a bounded number of files and reads only the keys it affects. Jobs
append files where possible, compact them periodically, and rewrite only partitions that have rows
removed. Spark replays an interrupted batch on restart, so batch processing is idempotent.
"""

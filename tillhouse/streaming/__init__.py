"""Streaming jobs that consume the message topics.

Till events can arrive days late and some clocks are years ahead, so any watermark would drop valid
sales. Without a watermark, Spark's state store would grow unbounded. These jobs keep their state in
tables instead, and each micro-batch appends no more than its own rows.
"""

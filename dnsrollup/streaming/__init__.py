"""Structured Streaming jobs over the message stream.

Log lines can arrive days late and must still be counted. A watermark would drop them, and a
streaming aggregation without one would have unbounded state. The queries are therefore stateless,
and each micro-batch writes to durable tables under a load ID that makes retries idempotent.
"""

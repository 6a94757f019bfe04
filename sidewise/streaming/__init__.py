"""Streaming jobs that incrementally update stored tables as fetched data arrives.

The upstream service corrects results weeks later, so no stream uses a watermark or drops late data. Each stream
converges to the same tables regardless of micro-batch boundaries, input order, replays or restarts.
"""

"""Streaming jobs that update the marts and other tables as viewings arrive.

Viewings can arrive weeks late and must still be counted, so they cannot be dropped by a watermark.
The resulting unbounded state (every distinct viewing, every open session) is stored in Parquet tables
partitioned by week, and each batch reads only the weeks it affects. Results are independent of batch
boundaries, arrival order and restarts.
"""

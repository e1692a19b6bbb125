"""Structured Streaming jobs that keep stored tables up to date.

Late data is never dropped, so no job sets a watermark. The state of stateful jobs therefore grows
with the number of keys; the recommended session settings keep it on disk in RocksDB.
"""

"""Structured Streaming jobs that incrementally update stored tables.

No job uses a watermark: late data is never dropped, so results don't depend on arrival order.
Each job stores its checkpoint and tables in one folder, and resumes from there on restart.
"""

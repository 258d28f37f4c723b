"""Streaming jobs. Each stores its results and checkpoints under one output directory and resumes from there.

Bank records can arrive weeks late and corrections at any time, so no job uses a watermark: late data is never
dropped, and results do not depend on micro-batch boundaries. Each job returns its running streaming query.
"""

"""Structured Streaming jobs that incrementally update stored tables as input files arrive.

Each job takes a stream from :func:`regweave.streaming.arrivals.read_file_stream` and a store.
The store also holds the checkpoint, so restarting with the same store resumes the job.
No job sets a watermark, because arbitrarily late rows must still be processed.
"""

"""Structured Streaming forms of the change-driven jobs.

Every stream keeps a checkpoint, so a stopped query resumes where it left off.  What a batch
writes goes to a folder of its own in a ``BatchStore``, so a batch that runs again after a failure
replaces its own output instead of adding to it.  Results don't depend on how the stream is cut
into batches, nor on the order in which its files come.
"""

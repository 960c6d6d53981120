"""Structured Streaming jobs over the complaint feed.

Every job reads the feed as a file stream, checkpoints its progress and state
under the session's shared storage, and writes through a sink that applies
each micro-batch exactly once: a batch is written to its own folder, named
by batch id, with overwrite, so a batch replayed after a restart replaces its
own earlier attempt and changes nothing else.
"""

"""Structured Streaming jobs whose results stay exact with late-arriving or duplicate rows.

By default, a job processes all available input and exits, so a scheduler can run it again later.
Given a trigger interval in ``every``, it keeps running. In both modes it resumes from the checkpoint
in its job directory after a restart.
"""

"""Structured Streaming jobs that update the clickstream reports and CTR predictions as files arrive.

Each job's ``start`` returns a running query. Restarting with the same checkpoint directory resumes from the last
committed batch. No watermarks are used, so late data always updates the result, however late it arrives.
"""

"""Structured Streaming jobs over the pulse answer log (see ``answer_log``)."""

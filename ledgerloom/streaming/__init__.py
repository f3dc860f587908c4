"""Structured Streaming jobs that incrementally maintain tables from the invoice and organization feeds.

Updates can arrive weeks late and must not be dropped, so no job uses a watermark. Instead, a late update
corrects the stored output, and the result never depends on arrival order or micro-batch boundaries.
"""

"""Streaming jobs.

Each job processes the files currently available in its input table, then returns its updated output
table. When rerun with the same ``output_dir``, it resumes from its checkpoint.
"""

"""Structured Streaming jobs over landing folders of arriving table files.

Every job reads new files with a declared schema, keeps its progress in a
checkpoint folder so a restart resumes exactly where it stopped, and
maintains an output that, after all rows have arrived, equals the batch
report over the whole table.
"""

"""Readers and writers for the Parquet and text files passed between pipeline stages.

Text readers write malformed lines to their `quarantine` directory, or fail on the first one if none is given.
Writers overwrite previous output in the target directory, and fail if it contains any other files.
"""

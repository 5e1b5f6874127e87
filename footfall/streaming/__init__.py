"""Structured Streaming jobs. All of them keep late data and resume from their checkpoints.

Each job stores its checkpoint and tables under one base directory. By default, its query processes the available
files and then stops. Given a trigger interval such as "1 minute", it keeps running.
"""

"""End-to-end jobs that read the source extracts and store their results.

Each job takes an optional output folder. The default is a new folder under the shared checkpoint folder,
which suits ad hoc runs; pass one explicitly to keep the results or to resume an interrupted run.
"""

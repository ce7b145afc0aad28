"""DataFrame-to-DataFrame operators over the booking tables.

Every operator takes DataFrames and returns a lazy DataFrame, so callers can
chain them with ``DataFrame.transform`` and Catalyst plans the whole job.
"""

"""DataFrame transformations used to build the jobs.

The data may be heavily skewed towards a single listing, seller or request. Operators therefore reduce each key's
rows before shuffling, and never send all of them to a single task.
"""

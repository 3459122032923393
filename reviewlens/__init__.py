"""reviewlens: business listing and review analytics on Spark DataFrames.

Raw ``^``-delimited business and review files (or their line tables) are
validated, typed and turned into place, rating, ranking, deduplication and
data-quality reports.  Every report is a lazy DataFrame plan built from
Spark's own functions; only the writers and a few size checks run jobs.
"""

__version__ = "0.1.0"

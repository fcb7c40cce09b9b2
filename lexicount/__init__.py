"""lexicount: word-frequency analytics on Spark DataFrames.

Text arrives as lines (a table column, text files or raw file bytes); the
library splits lines into words, counts them, merges partial counts, ranks
words, keeps the highest distinct frequencies overall or per group, lays
counts out in Java-hash buckets, writes text reports and regenerates
seeded random corpora.  Every step is a DataFrame-to-DataFrame function
built from Spark's own expressions, so Catalyst plans and Spark executes
all of the work.
"""

__version__ = "0.1.0"

"""audiscope: find an audience segment in a large table of user comments.

The library profiles and cleans comments, labels them with phrase rules,
embeds them with word vectors, trains and compares classifiers, scores the
comments the rules cannot label, and reports the segment's size, its words
and the creators it follows.  Every step is a function from DataFrames to
DataFrames, so the whole job runs on Spark and scales with the cluster.
"""

__version__ = "0.1.0"

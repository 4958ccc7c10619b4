"""Models trained with Spark MLlib on features that are computed with DataFrames."""

# Default train/test split: train on the first three hours of a recording and test on the rest.
HOLDOUT_FROM_S = 10_800

"""Five classifiers that train in passes over partitioned data and score DataFrames."""

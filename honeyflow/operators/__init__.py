"""DataFrame operators: each takes DataFrames and returns a DataFrame.

They hold the logic of the jobs and work on batch and, where Spark allows,
streaming input alike.
"""

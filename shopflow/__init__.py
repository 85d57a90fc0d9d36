"""shopflow: e-commerce and clickstream warehouse jobs on Spark DataFrames.

Behaviour logs and database change records become dimension tables, cleaned
facts and windowed summaries; batch jobs cover rankings, user activity, joins,
partitioned exports and table maintenance.  Every job is a function from
DataFrames (or a session and a data folder) to a DataFrame, so Catalyst plans
the whole query and nothing passes through the Spark driver.
"""

__all__ = ["session"]

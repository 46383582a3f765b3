"""Helpers for inspecting shuffles in a job's physical plan."""

import re


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles_by_key(df, key):
    """Count the shuffles in the plan whose hash partitioning keys include `key`."""
    return len(
        re.findall(rf"Exchange hashpartitioning\(.*\b{key}#", get_executed_plan(df))
    )

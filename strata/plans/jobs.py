"""Turning warehouse functions into jobs over a folder of extracts."""

from __future__ import annotations

import functools

from strata.plans.warehouse import warehouse


def over_folder(fn):
    """Make ``fn(warehouse)`` callable as ``fn(spark, folder)``.

    The undecorated function stays reachable as ``.on(warehouse)`` for
    callers that already hold a warehouse.
    """
    @functools.wraps(fn)
    def run(spark, folder):
        return fn(warehouse(spark, folder))

    run.on = fn
    return run

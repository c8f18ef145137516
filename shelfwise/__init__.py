"""shelfwise: turn landed retail crawl responses into clean product catalogues with Spark.

Every operator is a DataFrame -> DataFrame function. Shop differences live in profile data
(:mod:`shelfwise.profiles`); jobs that write or stream live in :mod:`shelfwise.plans` and
:mod:`shelfwise.streaming`.
"""

__version__ = "0.1.0"

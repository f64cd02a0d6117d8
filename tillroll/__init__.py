"""tillroll: sales, stock and organisation analytics for a retailer, on Spark DataFrames.

The package is organised as

* ``sources``   -- declared table schemas, checked loading, committed writes;
* ``functions`` -- Column helpers (text folding, money, org-chart paths, calendar parts);
* ``operators`` -- reusable DataFrame-in, DataFrame-out building blocks;
* ``plans``     -- the named reports and jobs, each a function of ``(spark, source)``;
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

from tillroll.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]

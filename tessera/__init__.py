"""tessera: customer and commerce analytics as Spark DataFrame jobs.

The package is organised in layers:

* ``sources``   declared schemas of the raw tables and readers for them;
* ``functions`` column expressions shared by many jobs (text cleaning,
  calendars, exact rounding);
* ``operators`` reusable DataFrame -> DataFrame building blocks (top-k per
  group, shares of a total, state histories, funnels, interval joins,
  itemsets, coverage of a panel, versioned table sinks);
* ``plans``     one module per business domain, one function per job;
* ``streaming`` incremental versions of jobs that must keep a result up to
  date while rows arrive.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

"""contrail: airline flight analytics as lazy Spark DataFrame jobs.

Packages:

* :mod:`contrail.sources` - stored tables, raw text and CSV files, writers;
* :mod:`contrail.functions` - column expressions for splitting and strict parsing;
* :mod:`contrail.operators` - reusable DataFrame operators (co-occurrence,
  ranking, corrections, graphs, sketches, the risk model);
* :mod:`contrail.plans` - the reports and jobs composed from them;
* :mod:`contrail.streaming` - the continuously running variants;
* :mod:`contrail.jobs` - one runnable entry point per report or job.
"""

__version__ = "0.1.0"

"""cadastral: batch and streaming analytics over a company registry, on Spark.

The registry arrives as company extracts (``empresas``) and partner
extracts (``socios``): loose ``;``-separated Latin-1 text files in a landing
folder, or the same files inside ZIP archives.  The package takes them
through three layers:

* bronze: raw rows, every column kept as text (:mod:`cadastral.sources`,
  :mod:`cadastral.plans.jobs`);
* silver: renamed, typed rows that keep every input row
  (:mod:`cadastral.operators.refine`);
* gold: per company key and size code, the partner count, a foreign-partner
  flag and a target flag (:mod:`cadastral.operators.indicators`).

Around that core sit data-quality audits, profiles, sketches, corporate
ownership graphs, streaming ingestion and a JDBC export.  Every operator is a
plain ``DataFrame -> DataFrame`` function; jobs take a session and paths.
Importing the package starts nothing.
"""

__all__ = ["schemas", "functions", "sources", "operators", "plans", "streaming"]


def _ship_by_value() -> None:
    """Let Python tasks run without the package installed on executors:
    functions of this package sent to tasks are pickled by value."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()

"""cinelytics: movie rating and tagging analytics on Apache Spark.

Reports over a catalogue of movies, the ratings and tags users give them and
the raw files those arrive in, written as DataFrame transformations of
built-in Spark expressions so the same code runs on a laptop or a cluster.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# The few Python functions that run on executors (tag normalization, per-task
# summaries, block scoring) are shipped with their code, so executors need
# not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

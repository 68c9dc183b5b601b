"""PySpark daemon that forks the Python workers of a local session.

Every worker needs the array libraries, and importing them often takes longer than the task itself.
Preloading them in the daemon lets all forked workers share them.
"""

import importlib

from pyspark import daemon

PRELOADED_MODULES = ("pandas", "pyarrow.compute", "pyspark.ml.linalg")

if __name__ == "__main__":
    for name in PRELOADED_MODULES:
        importlib.import_module(name)
    daemon.manager()

"""marketlens: Spark-native analytics and data-quality audits for online retail data.

Pure DataFrame operators live in :mod:`marketlens.operators`; runnable reports that read a
folder of tables live in :mod:`marketlens.plans`; readers, schemas, ingest and sinks live in
:mod:`marketlens.sources`; continuous monitors live in :mod:`marketlens.streaming`.
"""

__version__ = "0.1.0"

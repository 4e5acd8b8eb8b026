"""unifold: consolidate messy identity feeds into one document per real-world entity.

The library is a set of lazy DataFrame operators (``unifold.operators``), column
expressions (``unifold.functions``), readers and writers (``unifold.sources``),
whole jobs composed from them (``unifold.plans``) and incremental variants that run
on Structured Streaming (``unifold.streaming``). Everything is expressed with
built-in Spark expressions so that Catalyst plans it and the same job runs on a
laptop or on a cluster.
"""

__version__ = "0.1.0"

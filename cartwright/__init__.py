"""cartwright: batch goods recommendation and its data work on Apache Spark.

Behaviour counts become weighted ratings, members and goods get dense ids,
ALS models are trained and evaluated, top-N lists are published to a keyed
store, and table and streaming jobs keep the inputs clean and the lists fresh.
See ``cartwright.plans`` for runnable jobs and ``cartwright.operators`` for
the DataFrame operators they are built from.
"""

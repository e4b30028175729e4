"""keyfold: validation, enrichment and materialization of keyed command logs on Spark.

Command logs of creates, updates and deletes are turned into validated changelogs and
current-state tables, in batch and in Structured Streaming.  The general operators live in
``keyfold.operators``; the product-catalog rules composed from them live in
``keyfold.plans.catalog``.
"""

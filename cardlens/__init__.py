"""Card-transaction analytics and fraud screening on Apache Spark.

``cardlens.plans.queries`` runs any analysis by name over a folder of raw
tables; ``cardlens.operators`` holds the DataFrame-to-DataFrame operators
behind them; ``cardlens.sources`` reads, types and merges inputs;
``cardlens.streaming`` keeps card-day indicators current from a stream.
"""

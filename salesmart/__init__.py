"""salesmart: cleaning, incremental loading and analysis of retail sales transactions on Spark.

Layout:
- `salesmart.functions`: column expressions (parsing, label normalisation, age bands, literals)
- `salesmart.sources`: delivered CSV files and the job's tables (`SalesStore`)
- `salesmart.operators`: DataFrame -> DataFrame steps (cleaning, keys, checkpoint, summary,
  reports, dashboard, run log, audits, estimates, trend)
- `salesmart.plans`: jobs (the incremental load and its replay, the report bundle, ready-made queries)
- `salesmart.streaming`: the same cleaning and keyed insert as Structured Streaming queries
"""

__version__ = "0.1.0"

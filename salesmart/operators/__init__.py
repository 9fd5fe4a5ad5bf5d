"""DataFrame -> DataFrame operators of the sales job, built from Spark's own operators.

- `cleaning`: parsing, copy groups, stage tags, clean rows, counters, quarantine, simple cleaner
- `keys`: earliest row per id, new ids, facts after an insert, key conflicts
- `deliveries`: what each delivered file holds and what a date checkpoint would do to it
- `checkpoint`: current mark, batch after the mark, skipped rows, next mark, late arrivals
- `summary`: daily, category and gender aggregates, the long summary, its refresh and export order
- `reports`: the report's top-k queries and the revenue reconciliation
- `dashboard`: the slice and every figure drawn from it
- `runlog`: queries over the quality log
- `audit`: stated totals, label spellings, fact-table rule checks
- `estimates`, `trend`: sketches, anomaly days, trend fit and forecast
- `ordering`: running maxima over an arrival order, range by range
"""

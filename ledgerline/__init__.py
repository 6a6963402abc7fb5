"""ledgerline: receipt and expense reconciliation as Spark DataFrame jobs.

The package turns raw receipt inputs (a stored ledger, scanned receipt files,
invoice text, storefront page captures, a chat upload stream, model output and
reviewer answers) into a verified, policy-checked ledger and expense reports.

Layout:
    sources    typed readers for the input tables and receipt folders
    functions  column-expression helpers (text, money, dates, identity) and
               distributed building blocks (row numbering, bounded broadcast)
    operators  DataFrame -> DataFrame operators, one per data task
    plans      jobs that read a table folder and run one or more operators
    streaming  Structured Streaming versions of the incremental jobs
"""

__all__ = ["session"]

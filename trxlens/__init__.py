"""trxlens: transaction-log analytics and table jobs as Spark DataFrame functions.

Subpackages:

* :mod:`trxlens.functions` - column expressions that read raw transaction text.
* :mod:`trxlens.operators` - DataFrame operators: transaction metrics, exact
  quantiles, whole-column statistics, joins and projections.
* :mod:`trxlens.sources` - readers and loaders: JSON Lines, CSV, delimited text,
  spreadsheet exports and catalog tables.
* :mod:`trxlens.plans` - complete jobs over a folder of tables.
* :mod:`trxlens.streaming` - the same metrics kept current over arriving data.
"""

__version__ = "0.1.0"

"""kpiforge: governed finance KPIs as Spark DataFrame jobs.

Raw orders, customer extracts, a billing ledger and warranty claims are
staged, modelled as a star schema with a type-2 customer history, and rolled
up into monthly revenue, margin, growth, membership and warranty figures in
exact decimal arithmetic, with data controls that tie every published figure
back to its transactions.
"""

__version__ = "0.1.0"

"""wellspark: oil and gas production analytics as Spark DataFrame jobs.

Well production is joined to ownership shares, lab samples, plant recovery
factors and plan scenarios; gaps between sparse samples are filled; and daily
and monthly gas shrink, liquids yields, net volumes and barrels of oil
equivalent are derived, next to each well's cumulative, lateral-normalised and
3, 6 and 12-month output.

Every step is a function from DataFrames to DataFrames built from Spark's own
column expressions, so Catalyst prunes, pushes down and plans the work.
"""

__all__ = []

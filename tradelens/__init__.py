"""Spark analytics for international commodity-trade records.

The package turns delivered `;`-separated trade files into typed DataFrames
and answers the trade questions asked of them: transaction counts by
country, year and flow, mean and maximum trade values, the most-traded and
highest-priced commodities, data-quality profiles, incremental loading and
streaming counts. Every report is a lazy DataFrame built from Spark's
built-in expressions, so Catalyst prunes columns, pushes filters into the
scan and aggregates partially before each shuffle.

Subpackages:

* ``functions`` -- column expressions: line parsing and name folding.
* ``sources`` -- reading lines and tables, writing report files.
* ``operators`` -- reusable filters, aggregates, rankings and join helpers.
* ``plans`` -- the reports and jobs composed from the operators.
* ``streaming`` -- the same counts kept up to date over arriving data.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

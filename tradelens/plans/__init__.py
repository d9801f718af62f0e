"""Reports and jobs composed from the operators.

Each report has two forms: a function over a typed trade DataFrame (usable
on any source: the stored table, freshly parsed lines, a stream) and a
function of ``(spark, folder)`` that reads the stored tables of a data
folder. Where SQL can state a report's result, the module beside it holds
that SQL as a constant; the tests run it on DuckDB and compare.
"""

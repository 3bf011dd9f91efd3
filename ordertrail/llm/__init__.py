"""Operators that prepare text collections for training language models.

Each module holds one operator over DataFrames; :mod:`ordertrail.llm.jobs`
holds the jobs of ``(spark, tables_dir)`` that apply them to whole tables.
Nothing outside this subpackage imports it.

Operators take the columns they need by name and return the identifier with
their own results, so extra columns in the input, whatever their names, neither
clash nor travel through the work.
"""

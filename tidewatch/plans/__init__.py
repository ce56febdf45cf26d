"""Complete jobs of ``(spark, tables_dir)``: read the tables, run operators, write outputs.

Each job returns its result as a DataFrame. Jobs that write tables (outputs, side outputs,
quarantines, exports) place them in a fresh folder below the shared work folder and return
the output table as read back from storage.
"""

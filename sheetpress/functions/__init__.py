"""Column expressions composed entirely of built-in Spark functions.

Functions ending in ``_sql`` take and return Spark SQL strings instead of columns. They build the
expressions used inside array lambdas: a SQL string reaches the JVM in one call, whereas the Column
API would need thousands. Only column names and this package's own constants are interpolated into
the SQL. Values from users or tables, such as titles and sheet names, are always passed as columns.
"""

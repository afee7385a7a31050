"""Schema-generic DataFrame -> DataFrame operators.

Operators take column names as arguments and pass unknown columns through, so the same
operator serves orders, customers and products.  None of them collects rows to the driver;
the few that return a Python value return a scalar aggregate.
"""
